-- uses: gauge_copies, station_series
WITH counted AS (
    SELECT * FROM gauge_copies
    WHERE fetched_at <= ts + INTERVAL 120 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY site_id, code, ts ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
)
SELECT basin_id, series, date_trunc('hour', ts) AS ts, avg(value) AS value,
       count(value) AS n_readings
FROM counted JOIN station_series USING (site_id, code)
GROUP BY ALL
