-- uses: hourly_feature_table, training_examples
WITH expected AS (
    SELECT basin_id,
           unnest(['midstream_flow', 'bridge_flow_est', 'lake_height', 'outlet_flow']) AS target
    FROM (SELECT DISTINCT basin_id FROM stations)
), present AS (
    SELECT basin_id, count(DISTINCT ts) AS n_hours, list(DISTINCT name) AS names
    FROM hourly_feature_table UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (basin_id, ts))))
    GROUP BY basin_id
), examples AS (
    SELECT basin_id, target, count(*) AS n FROM training_examples GROUP BY ALL
)
SELECT basin_id, target, coalesce(n_hours, 0) AS n_hours, coalesce(n, 0) AS n_examples,
       coalesce(n, 0) >= 10 AS ready,
       list_sort(list_filter(
           [target, 'headwater_height', 'tributary_flow', 'bridge_height',
            'headwater_height_3h_ago', 'headwater_height_6h_ago',
            'tributary_flow_3h_ago', 'tributary_flow_6h_ago',
            'precip_south', 'precip_east', 'precip_north', 'precip_west',
            'precip_south_saturation', 'seasonal_cycle', 'lake_headroom'],
           lambda name: NOT list_contains(coalesce(names, []), name))) AS empty_columns
FROM expected LEFT JOIN present USING (basin_id) LEFT JOIN examples USING (basin_id, target)
