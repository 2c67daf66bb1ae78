-- uses: gauge_hourly_means
WITH sent AS (
    SELECT *, unnest(range(25))::INTEGER AS lag_hours
    FROM gauge_hourly_means
    WHERE series IN ('headwater_height', 'tributary_flow') AND value IS NOT NULL
), scores AS (
    SELECT u.basin_id, u.series AS upstream, d.series AS downstream, lag_hours,
           corr(u.value, d.value) AS correlation, count(*) AS n_pairs
    FROM sent u
    JOIN gauge_hourly_means d ON d.basin_id = u.basin_id AND d.ts = u.ts + to_hours(lag_hours)
    WHERE d.series IN ('midstream_flow', 'bridge_height', 'lake_height', 'outlet_flow')
      AND d.value IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 24 AND max(u.value) - min(u.value) > 1e-6
       AND max(d.value) - min(d.value) > 1e-6
), best AS (
    SELECT * FROM scores
    QUALIFY correlation
        >= max(correlation) OVER (PARTITION BY basin_id, upstream, downstream) - 1e-9
)
SELECT * FROM best
QUALIFY lag_hours = min(lag_hours) OVER (PARTITION BY basin_id, upstream, downstream)
