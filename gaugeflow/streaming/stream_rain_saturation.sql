-- uses: rain_hourly_utc, soil_saturation
SELECT location_id, basin_id, series, ts, precip_mm, saturation_mm
FROM rain_hourly_utc JOIN soil_saturation USING (location_id, ts, basin_id, series)
QUALIFY ts = max(ts) OVER (PARTITION BY location_id)
