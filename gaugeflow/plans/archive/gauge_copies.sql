-- The gauge archive in UTC, with values that aren't finite as null.
SELECT site_id, code, timezone('UTC', ts) AS ts, CASE WHEN isfinite(value) THEN value END AS value,
       timezone('UTC', fetched_at) AS fetched_at
FROM gauge_readings
