-- Every point of the last series of each code in each readable gauge response.
WITH parsed AS (
    SELECT payload_id, site_id, timezone('UTC', fetched_at) AS fetched_at,
           from_json(CASE WHEN json_valid(body) THEN body END, '{"value": {"timeSeries": [{
               "variable": {"variableCode": [{"value": "VARCHAR"}]},
               "values": [{"value": [{"dateTime": "VARCHAR", "value": "VARCHAR"}]}]}]}}'
           )['value']['timeSeries'] AS all_series
    FROM gauge_payloads
), series AS (
    SELECT * EXCLUDE (all_series), unnest(all_series) AS one,
           generate_subscripts(all_series, 1) AS series_no
    FROM parsed
), counted AS (
    SELECT payload_id, site_id, fetched_at,
           one['variable']['variableCode'][1]['value'] AS code, one['values'][1]['value'] AS points
    FROM series
    WHERE code IS NOT NULL
    QUALIFY series_no = max(series_no) OVER (PARTITION BY payload_id, code)
), points AS (
    SELECT * EXCLUDE (points), unnest(points) AS point,
           (generate_subscripts(points, 1) - 1)::INTEGER AS point_index
    FROM counted
)
SELECT payload_id, code, point_index, site_id, fetched_at,
       point['dateTime'] AS raw_time, point['value'] AS raw_value,
       CASE WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
            THEN timezone('UTC', try_cast(raw_time AS TIMESTAMPTZ)) END AS ts,
       CASE WHEN regexp_full_match(raw_value, ' *[+-]?[\d.]+([eE][+-]?\d+)? *')
             AND isfinite(try_cast(raw_value AS DOUBLE))
            THEN try_cast(raw_value AS DOUBLE) END AS value
FROM points
