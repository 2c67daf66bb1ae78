-- uses: gauge_hourly_means
WITH compared AS (
    SELECT basin_id, series, ts, value,
           lag(value) OVER hours AS before, lead(value) OVER hours AS after,
           quantile_cont(value, [0.05, 0.5, 0.95]) OVER (PARTITION BY basin_id, series) AS p
    FROM gauge_hourly_means
    WINDOW hours AS (PARTITION BY basin_id, series ORDER BY ts)
)
SELECT basin_id, series, ts, value,
       coalesce(value - greatest(before, after, p[2]) > margin
                OR least(before, after, p[2]) - value > margin, false) AS is_spike,
       if(is_spike, (before + after) / 2, value) AS screened_value
FROM (SELECT *, p[3] - p[1] + abs(after - before) + 1e-6 AS margin FROM compared)
