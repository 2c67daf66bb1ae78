-- uses: published_forecast_history, gauge_hourly_means, hourly_feature_table
WITH outcomes AS (
    SELECT basin_id, series AS target, ts AS valid_ts, value AS observed FROM gauge_hourly_means
    UNION ALL
    SELECT basin_id, 'bridge_flow_est', ts, bridge_flow_est
    FROM hourly_feature_table
    WHERE bridge_height IS NOT NULL
)
SELECT basin_id, target, ts, valid_ts, current_value, projected, observed,
       projected - observed AS forecast_error,
       (projected >= current_value) = (observed >= current_value - 1e-6) AS direction_hit
FROM published_forecast_history LEFT JOIN outcomes USING (basin_id, target, valid_ts)
WHERE current_value IS NOT NULL AND projected IS NOT NULL
