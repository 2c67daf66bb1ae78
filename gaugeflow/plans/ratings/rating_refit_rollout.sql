-- uses: hourly_feature_table, rating_params_refresh
WITH bridges AS (
    SELECT *, if(high_a * breakpoint ^ high_b = 0, 1,
                 (low_a * breakpoint ^ low_b) / (high_a * breakpoint ^ high_b)) AS continuity
    FROM stations JOIN rating_params_refresh USING (site_id)
    WHERE site_role = 'bridge'
), rated AS (
    SELECT basin_id, ts, site_id, origin, bridge_height, bridge_flow_est AS flow_before,
           CASE WHEN coalesce(bridge_height, 0) <= 0 THEN 0
                WHEN bridge_height <= breakpoint THEN low_a * bridge_height ^ low_b
                ELSE high_a * bridge_height ^ high_b * continuity END AS flow
    FROM hourly_feature_table LEFT JOIN bridges USING (basin_id)
)
SELECT * EXCLUDE (flow), CASE WHEN isfinite(flow) THEN flow END AS bridge_flow_est FROM rated
