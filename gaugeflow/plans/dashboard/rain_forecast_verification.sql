-- uses: rain_forecast_vintages, rain_hourly_utc
WITH intervals AS (
    SELECT v.basin_id, (lead_seconds // 86400)::INTEGER AS lead_days,
           precip_expected_mm AS forecast, sum(precip_mm) AS fallen
    FROM rain_forecast_vintages v
    JOIN rain_hourly_utc r ON r.basin_id = v.basin_id AND ts >= start_ts AND ts < end_ts
    WHERE series = 'precip_south' AND n_readings > 0 AND lead_seconds >= 0
      AND precip_expected_mm IS NOT NULL
    GROUP BY v.basin_id, fetched_at, start_ts, end_ts, lead_seconds, precip_expected_mm
    HAVING count(*) = epoch(end_ts - start_ts) / 3600
)
SELECT basin_id, lead_days, count(*) AS n_intervals, sum(forecast) AS forecast_mm,
       sum(fallen) AS observed_mm, avg(abs(forecast - fallen)) AS mae_mm,
       count(*) FILTER (forecast > 0 AND fallen > 0) AS n_hits,
       count(*) FILTER (forecast <= 0 AND fallen > 0) AS n_misses,
       count(*) FILTER (forecast > 0 AND fallen <= 0) AS n_false_alarms
FROM intervals
GROUP BY basin_id, lead_days
