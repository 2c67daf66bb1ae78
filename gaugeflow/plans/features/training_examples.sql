-- uses: hourly_feature_table
WITH needed AS (
    SELECT basin_id, ts, midstream_flow, bridge_flow_est, lake_height, outlet_flow,
           headwater_height, tributary_flow, bridge_height,
           headwater_height_3h_ago, headwater_height_6h_ago,
           tributary_flow_3h_ago, tributary_flow_6h_ago,
           precip_south, precip_east, precip_north, precip_west,
           precip_south_saturation, seasonal_cycle, lake_headroom
    FROM hourly_feature_table
), filled_forward AS (
    SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (PARTITION BY basin_id ORDER BY ts)
    FROM needed
), filled AS (
    SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (PARTITION BY basin_id ORDER BY ts DESC)
    FROM filled_forward
), labelled AS (
    SELECT basin_id, ts, target, lead(ts, 6) OVER hours AS label_ts,
           lead(value, 6) OVER hours AS label, * EXCLUDE (basin_id, ts, target, value)
    FROM filled UNPIVOT INCLUDE NULLS (
        value FOR target IN (midstream_flow, bridge_flow_est, lake_height, outlet_flow))
    WINDOW hours AS (PARTITION BY basin_id, target ORDER BY ts)
)
SELECT * FROM labelled WHERE COLUMNS(*) IS NOT NULL
