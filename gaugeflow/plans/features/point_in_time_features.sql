-- Here every run does meet its basin's whole history.
-- uses: gauge_copies, station_series, rating_formulas, hourly_feature_table
WITH copies AS (
    SELECT basin_id, series, ts, value, fetched_at
    FROM gauge_copies JOIN station_series USING (site_id, code)
    UNION ALL
    SELECT basin_id, series, local_time, CASE WHEN isfinite(precip_mm) THEN precip_mm END,
           timezone('UTC', fetched_at)
    FROM rain_readings JOIN rain_locations USING (location_id)
), revisions AS MATERIALIZED (
    SELECT basin_id, series, date_trunc('hour', ts) AS hour, value, fetched_at,
           lead(fetched_at, 1, 'infinity'::TIMESTAMP) OVER (
               PARTITION BY basin_id, series, ts ORDER BY fetched_at, value NULLS FIRST
           ) AS replaced_at
    FROM copies
), runs AS (
    SELECT DISTINCT basin_id, date_trunc('hour', fetched_at) + INTERVAL 1 HOUR AS run_ts
    FROM gauge_copies JOIN stations USING (site_id)
), records AS (
    SELECT basin_id, run_ts,
           max(hour) FILTER (series IN ('bridge_height', 'outlet_height') AND value IS NOT NULL)
               AS ts,
           min(hour) FILTER (series NOT LIKE 'precip%') AS first_hour,
           count(value) FILTER (series = 'lake_height') > 0 AS has_lake
    FROM runs JOIN revisions USING (basin_id)
    WHERE fetched_at < run_ts AND run_ts <= replaced_at
    GROUP BY ALL
), cells AS (
    SELECT basin_id, run_ts, ts, has_lake, series, date_diff('hour', hour, ts) AS ago,
           if(series LIKE 'precip%', sum(value), avg(value)) AS v
    FROM records JOIN revisions USING (basin_id)
    WHERE fetched_at < run_ts AND run_ts <= replaced_at
      AND hour BETWEEN greatest(first_hour, ts - INTERVAL 71 HOUR) AND ts
    GROUP BY basin_id, run_ts, ts, has_lake, series, hour
), seen AS (
    SELECT basin_id, run_ts, ts,
           max(v) FILTER (series = 'headwater_height' AND ago = 0) AS headwater_height,
           max(v) FILTER (series = 'tributary_flow' AND ago = 0) AS tributary_flow,
           max(v) FILTER (series = 'bridge_height' AND ago = 0) AS bridge_height,
           max(v) FILTER (series = 'headwater_height' AND ago = 3) AS headwater_height_3h_ago,
           max(v) FILTER (series = 'headwater_height' AND ago = 6) AS headwater_height_6h_ago,
           max(v) FILTER (series = 'tributary_flow' AND ago = 3) AS tributary_flow_3h_ago,
           max(v) FILTER (series = 'tributary_flow' AND ago = 6) AS tributary_flow_6h_ago,
           coalesce(max(v) FILTER (series = 'precip_south' AND ago = 0), 0) AS precip_south,
           coalesce(max(v) FILTER (series = 'precip_east' AND ago = 0), 0) AS precip_east,
           coalesce(max(v) FILTER (series = 'precip_north' AND ago = 0), 0) AS precip_north,
           coalesce(max(v) FILTER (series = 'precip_west' AND ago = 0), 0) AS precip_west,
           coalesce(sum(v) FILTER (series = 'precip_south'), 0) AS precip_south_saturation,
           sin(2 * pi() * dayofyear(ts) / 365) AS seasonal_cycle,
           if(has_lake, max(if(v > 911, 0, 911 - v)) FILTER (series = 'lake_height' AND ago = 0), 0)
               AS lake_headroom,
           max(v) FILTER (series = 'midstream_flow' AND ago = 0) AS midstream_flow,
           0 AS bridge_flow_est,
           max(v) FILTER (series = 'lake_height' AND ago = 0) AS lake_height,
           max(v) FILTER (series = 'outlet_flow' AND ago = 0) AS outlet_flow
    FROM cells
    GROUP BY basin_id, run_ts, ts, has_lake
), changes AS (
    SELECT basin_id, run_ts, coalesce(list(feature ORDER BY feature) FILTER (
               coalesce(abs(was - final) > 1e-6, (was IS NULL) <> (final IS NULL))
           ), []) AS changed_features
    FROM (FROM seen UNPIVOT INCLUDE NULLS (was FOR feature IN (COLUMNS(* EXCLUDE (
        basin_id, run_ts, ts, midstream_flow, bridge_flow_est, lake_height, outlet_flow)))))
    JOIN (FROM hourly_feature_table
          UNPIVOT INCLUDE NULLS (final FOR feature IN (COLUMNS(* EXCLUDE (basin_id, ts)))))
    USING (basin_id, ts, feature)
    GROUP BY ALL
), flows AS (
    SELECT basin_id, run_ts,
           CASE WHEN coalesce(bridge_height, 0) <= 0 THEN 0
                WHEN bridge_height <= breakpoint THEN low_a * bridge_height ^ low_b
                ELSE high_a * bridge_height ^ high_b * continuity END AS flow
    FROM seen LEFT JOIN (FROM rating_formulas WHERE site_role = 'bridge') USING (basin_id)
)
SELECT seen.* REPLACE (CASE WHEN isfinite(flow) THEN flow END AS bridge_flow_est), changed_features
FROM seen JOIN flows USING (basin_id, run_ts) LEFT JOIN changes USING (basin_id, run_ts)
