-- uses: outlook_response_entries
WITH intervals AS (
    SELECT *, 24 * coalesce(try_cast(regexp_extract(valid_time, '/P(\d+)D', 1) AS BIGINT), 0)
              + coalesce(try_cast(regexp_extract(valid_time, 'T(\d+)H$', 1) AS BIGINT), 0) AS length
    FROM outlook_response_entries
    WHERE regexp_full_match(valid_time, '[^/]*/P(\d+D)?(T\d+H)?')
)
SELECT basin_id, fetched_at, ts AS start_ts, ts + to_hours(length) AS end_ts,
       floor((epoch_us(ts) - epoch_us(fetched_at)) / 1e6)::BIGINT AS lead_seconds,
       precip_expected_mm
FROM intervals
WHERE length > 0
QUALIFY row_number() OVER (
    PARTITION BY basin_id, fetched_at, ts ORDER BY payload_id DESC, place DESC) = 1
