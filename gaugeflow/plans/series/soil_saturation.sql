-- uses: rain_hourly_utc
SELECT location_id, ts, basin_id, series, sum(precip_mm) OVER days AS saturation_mm,
       (count(*) FILTER (n_readings > 0) OVER days)::INTEGER AS hours_observed
FROM rain_hourly_utc
WINDOW days AS (PARTITION BY location_id ORDER BY ts ROWS 71 PRECEDING)
