-- uses: gauge_hourly_means
WITH hours AS (
    SELECT *, count(value) OVER w AS run, lag(value) OVER w AS earlier, lead(value) OVER w AS later
    FROM gauge_hourly_means
    WINDOW w AS (PARTITION BY basin_id, series ORDER BY ts)
)
SELECT basin_id, series, min(ts) AS start_ts, max(ts) + INTERVAL 1 HOUR AS end_ts,
       count(*) AS n_hours, max(earlier) AS value_before, max(later) AS value_after,
       CASE WHEN value_before IS NULL AND value_after IS NULL THEN 'whole'
            WHEN value_before IS NULL THEN 'leading'
            WHEN value_after IS NULL THEN 'trailing'
            ELSE 'inner' END AS kind
FROM hours
WHERE value IS NULL
GROUP BY basin_id, series, run
