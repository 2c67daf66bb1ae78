-- The feature rows twice: with rain by the local clock, and `aligned` to its true UTC hour.
-- uses: basin_hourly_table, rain_hourly_utc, rating_formulas
WITH true_rain AS (
    SELECT basin_id, ts,
           max(precip_mm) FILTER (series = 'precip_south') AS south,
           max(precip_mm) FILTER (series = 'precip_east') AS east,
           max(precip_mm) FILTER (series = 'precip_north') AS north,
           max(precip_mm) FILTER (series = 'precip_west') AS west
    FROM rain_hourly_utc
    GROUP BY basin_id, ts
), grid AS (
    SELECT false AS aligned, * FROM basin_hourly_table
    UNION ALL
    SELECT true, h.* REPLACE (
        coalesce(south, 0) AS precip_south, coalesce(east, 0) AS precip_east,
        coalesce(north, 0) AS precip_north, coalesce(west, 0) AS precip_west)
    FROM basin_hourly_table h LEFT JOIN true_rain USING (basin_id, ts)
), derived AS (
    SELECT grid.*, dayofyear(ts)::INTEGER AS day_of_year,
           sin(2 * pi() * dayofyear(ts) / 365) AS seasonal_cycle,
           sum(precip_expected_mm) OVER days AS precip_expected_mm_saturation,
           sum(precip_south) OVER days AS precip_south_saturation,
           sum(precip_east) OVER days AS precip_east_saturation,
           sum(precip_north) OVER days AS precip_north_saturation,
           sum(precip_west) OVER days AS precip_west_saturation,
           lag(headwater_height, 3) OVER hours AS headwater_height_3h_ago,
           lag(headwater_height, 6) OVER hours AS headwater_height_6h_ago,
           lag(tributary_flow, 3) OVER hours AS tributary_flow_3h_ago,
           lag(tributary_flow, 6) OVER hours AS tributary_flow_6h_ago,
           coalesce(headwater_height - lag(headwater_height) OVER hours, 0) AS headwater_trend,
           CASE WHEN count(lake_height) OVER (PARTITION BY basin_id) = 0 THEN 0
                WHEN lake_height IS NOT NULL THEN greatest(911 - lake_height, 0)
           END AS lake_headroom,
           CASE WHEN bridge_height IS NULL THEN if(aligned, NULL, 0)
                WHEN bridge_height <= 0 THEN 0
                WHEN bridge_height <= breakpoint THEN low_a * bridge_height ^ low_b
                ELSE high_a * bridge_height ^ high_b * continuity END AS bridge_flow_est
    FROM grid LEFT JOIN (FROM rating_formulas WHERE site_role = 'bridge') USING (basin_id)
    WINDOW hours AS (PARTITION BY aligned, basin_id ORDER BY ts),
           days AS (PARTITION BY aligned, basin_id ORDER BY ts ROWS 71 PRECEDING)
)
SELECT * REPLACE (CASE WHEN isfinite(bridge_flow_est) THEN bridge_flow_est END AS bridge_flow_est)
FROM derived
WHERE bridge_height IS NOT NULL OR outlet_height IS NOT NULL
