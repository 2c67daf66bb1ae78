-- uses: hourly_feature_table
WITH hours AS (
    SELECT basin_id, ts, midstream_flow, lake_height, outlet_flow,
           CASE WHEN bridge_height IS NOT NULL THEN bridge_flow_est END AS bridge_flow_est
    FROM hourly_feature_table
)
SELECT basin_id, target, ts, display_name, unit, source_target IS NOT NULL AS derived,
       amount * if(derived, ratio, 1) AS value
FROM hours UNPIVOT (amount FOR name IN (midstream_flow, bridge_flow_est, lake_height, outlet_flow))
JOIN board_targets ON name = coalesce(source_target, target)
