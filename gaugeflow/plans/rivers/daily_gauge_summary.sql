-- uses: current_readings, station_series
SELECT basin_id, series, timezone('America/Chicago', timezone('UTC', ts))::DATE AS local_date,
       count(*) AS n_readings, min(value) AS min_value, avg(value) AS mean_value,
       max(value) AS max_value, first(ts ORDER BY value DESC, ts) AS peak_ts,
       last(value ORDER BY ts) AS closing_value
FROM current_readings JOIN station_series USING (site_id, code)
WHERE value IS NOT NULL
GROUP BY ALL
