-- Every interval with a valid start in the rain-forecast responses.
WITH parsed AS (
    SELECT payload_id, basin_id, timezone('UTC', fetched_at) AS fetched_at,
           from_json(CASE WHEN json_valid(body) THEN body END,
               '{"properties": {"quantitativePrecipitation":
                   {"values": [{"validTime": "VARCHAR", "value": "DOUBLE"}]}}}'
           )['properties']['quantitativePrecipitation']['values'] AS entries
    FROM outlook_payloads
), entries AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM parsed
)
SELECT payload_id, basin_id, fetched_at, place, entry['validTime'] AS valid_time,
       timezone('UTC', try_cast(split_part(valid_time, '/', 1) AS TIMESTAMPTZ)) AS ts,
       CASE WHEN isfinite(entry['value']) THEN entry['value'] END AS precip_expected_mm
FROM entries
WHERE ts IS NOT NULL AND regexp_full_match(
    split_part(valid_time, '/', 1), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
