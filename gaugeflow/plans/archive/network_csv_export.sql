-- uses: current_readings, station_series
SELECT basin_id, ts,
       max(value) FILTER (series = 'headwater_flow') AS headwater_flow,
       max(value) FILTER (series = 'headwater_height') AS headwater_height,
       max(value) FILTER (series = 'tributary_flow') AS tributary_flow,
       max(value) FILTER (series = 'tributary_height') AS tributary_height,
       max(value) FILTER (series = 'midstream_flow') AS midstream_flow,
       max(value) FILTER (series = 'midstream_height') AS midstream_height,
       max(value) FILTER (series = 'bridge_flow') AS bridge_flow,
       max(value) FILTER (series = 'bridge_height') AS bridge_height,
       max(value) FILTER (series = 'lake_flow') AS lake_flow,
       max(value) FILTER (series = 'lake_height') AS lake_height,
       max(value) FILTER (series = 'outlet_flow') AS outlet_flow,
       max(value) FILTER (series = 'outlet_height') AS outlet_height
FROM current_readings JOIN station_series USING (site_id, code)
GROUP BY basin_id, ts
