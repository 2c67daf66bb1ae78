-- uses: current_readings, station_series
WITH counts AS (
    SELECT site_id, code, basin_id, count(ts) AS n_readings, count(ts) - count(value) AS n_null,
           count(*) FILTER (value <= 0) AS n_nonpositive
    FROM station_series LEFT JOIN current_readings USING (site_id, code)
    GROUP BY site_id, code, basin_id
), steps AS (
    SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER w) / 1e6 AS gap,
           row_number() OVER w
               - row_number() OVER (PARTITION BY site_id, code, value ORDER BY ts) AS run
    FROM current_readings
    WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY site_id, code ORDER BY ts)
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, code, value, run) AS run_length FROM steps
)
SELECT counts.*, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT date_trunc('hour', ts)) AS n_hours, max(gap) AS longest_gap_seconds,
       coalesce(max(run_length), 0) AS longest_flat_run
FROM counts LEFT JOIN runs USING (site_id, code)
GROUP BY ALL
