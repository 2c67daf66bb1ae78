-- The copy that counts for each location and clock time.
SELECT * FROM (
    SELECT location_id, local_time, CASE WHEN isfinite(precip_mm) THEN precip_mm END AS precip_mm,
           timezone('UTC', fetched_at) AS fetched_at
    FROM rain_readings
)
QUALIFY row_number() OVER (
    PARTITION BY location_id, local_time ORDER BY fetched_at DESC, precip_mm DESC NULLS LAST) = 1
