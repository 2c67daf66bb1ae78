-- uses: zone_aligned_features
WITH per_target AS (
    SELECT basin_id, ts, target, current_value,
           headwater_height, tributary_flow, bridge_height,
           headwater_height_3h_ago, headwater_height_6h_ago,
           tributary_flow_3h_ago, tributary_flow_6h_ago,
           precip_south, precip_east, precip_north, precip_west,
           precip_south_saturation, seasonal_cycle, lake_headroom
    FROM zone_aligned_features UNPIVOT INCLUDE NULLS (
        current_value FOR target IN (midstream_flow, bridge_flow_est, lake_height, outlet_flow))
), filled AS (
    SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (PARTITION BY basin_id, target ORDER BY ts)
    FROM per_target
), labels AS (
    SELECT basin_id, ts - INTERVAL 6 HOUR AS ts, target, current_value AS label FROM per_target
), labelled AS (
    SELECT basin_id, ts, target, current_value, label,
           filled.* EXCLUDE (basin_id, ts, target, current_value)
    FROM filled JOIN labels USING (basin_id, ts, target)
)
SELECT * FROM labelled WHERE COLUMNS(*) IS NOT NULL
