-- uses: gauge_hourly_means
SELECT basin_id, series, ts, value,
       lag(value, 3) OVER hours AS value_3h_ago,
       lag(value, 6) OVER hours AS value_6h_ago,
       coalesce(value - lag(value) OVER hours, 0) AS trend
FROM gauge_hourly_means
WINDOW hours AS (PARTITION BY basin_id, series ORDER BY ts)
