-- uses: basin_hourly_table
WITH hours AS (
    SELECT *, coalesce(lake_height >= 911 - 1e-9, false) AS spills,
           count(*) FILTER (NOT spills) OVER (PARTITION BY basin_id ORDER BY ts) AS run,
           ts = max(ts) OVER (PARTITION BY basin_id) AS is_last
    FROM basin_hourly_table
), full_hours AS (
    SELECT *, max(lake_height) OVER (PARTITION BY basin_id, run) AS peak FROM hours WHERE spills
)
SELECT basin_id, min(ts) AS start_ts, max(ts) + INTERVAL 1 HOUR AS end_ts, count(*) AS n_hours,
       peak AS peak_height, min(ts) FILTER (lake_height >= peak - 1e-9) AS peak_ts,
       max(outlet_flow) AS peak_outlet_flow, bool_or(is_last) AS ongoing
FROM full_hours
GROUP BY basin_id, run, peak
