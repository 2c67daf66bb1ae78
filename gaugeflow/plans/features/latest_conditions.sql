-- uses: hourly_feature_table
WITH newest AS (
    SELECT * FROM hourly_feature_table QUALIFY ts = max(ts) OVER (PARTITION BY basin_id)
), missing AS (
    SELECT basin_id, list(feature ORDER BY feature) AS names
    FROM newest UNPIVOT INCLUDE NULLS (value FOR feature IN (
        headwater_height, tributary_flow, bridge_height,
        headwater_height_3h_ago, headwater_height_6h_ago,
        tributary_flow_3h_ago, tributary_flow_6h_ago,
        precip_south, precip_east, precip_north, precip_west,
        precip_south_saturation, seasonal_cycle, lake_headroom))
    WHERE value IS NULL
    GROUP BY basin_id
)
SELECT basin_id, ts,
       strftime(timezone('America/Chicago', timezone('UTC', ts)), '%Y-%m-%d %I:%M %p')
           AS issued_local,
       date_diff('hour', ts, max(ts) OVER ()) AS hours_behind,
       midstream_flow, bridge_flow_est, lake_height, outlet_flow, lake_headroom, headwater_trend,
       coalesce(names, []) AS missing_features
FROM newest LEFT JOIN missing USING (basin_id)
