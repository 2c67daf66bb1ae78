-- Every entry with a valid time in the observed-rain responses whose arrays match.
-- uses: rain_responses
SELECT payload_id, location_id, fetched_at, place,
       try_strptime(clock, '%Y-%m-%dT%H:%M') AS local_time,
       CASE WHEN isfinite(amount) THEN amount END AS precip_mm
FROM (
    SELECT payload_id, location_id, fetched_at, unnest(times) AS clock, unnest(amounts) AS amount,
           generate_subscripts(times, 1) AS place
    FROM rain_responses
    WHERE len(times) = len(amounts)
)
WHERE regexp_full_match(clock, '\d{4}-\d\d-\d\dT\d\d:\d\d') AND local_time IS NOT NULL
