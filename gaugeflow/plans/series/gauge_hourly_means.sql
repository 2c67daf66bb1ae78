-- uses: current_readings, station_series
WITH named AS (
    SELECT basin_id, series, date_trunc('hour', ts) AS ts, value
    FROM current_readings JOIN station_series USING (site_id, code)
), grid AS (
    SELECT basin_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM named
    GROUP BY basin_id
)
SELECT basin_id, series, ts, avg(value) AS value, count(value) AS n_readings
FROM grid
JOIN (SELECT DISTINCT basin_id, series FROM named) USING (basin_id)
LEFT JOIN named USING (basin_id, series, ts)
GROUP BY basin_id, series, ts
