-- The two arrays of every observed-rain response.
SELECT payload_id, location_id, timezone('UTC', fetched_at) AS fetched_at,
       hourly['time'] AS times, hourly['precipitation'] AS amounts
FROM (
    SELECT *, from_json(CASE WHEN json_valid(body) THEN body END,
        '{"hourly": {"time": ["VARCHAR"], "precipitation": ["DOUBLE"]}}')['hourly'] AS hourly
    FROM rain_payloads
)
