-- uses: gauge_hourly_means, current_rain, rain_forecast_ingest
WITH gauges AS (
    SELECT basin_id, ts,
           max(value) FILTER (series = 'headwater_flow') AS headwater_flow,
           max(value) FILTER (series = 'headwater_height') AS headwater_height,
           max(value) FILTER (series = 'tributary_flow') AS tributary_flow,
           max(value) FILTER (series = 'tributary_height') AS tributary_height,
           max(value) FILTER (series = 'midstream_flow') AS midstream_flow,
           max(value) FILTER (series = 'midstream_height') AS midstream_height,
           max(value) FILTER (series = 'bridge_height') AS bridge_height,
           max(value) FILTER (series = 'lake_height') AS lake_height,
           max(value) FILTER (series = 'outlet_flow') AS outlet_flow,
           max(value) FILTER (series = 'outlet_height') AS outlet_height
    FROM gauge_hourly_means
    GROUP BY basin_id, ts
), rain AS (
    SELECT basin_id, series, date_trunc('hour', local_time) AS ts, precip_mm
    FROM current_rain JOIN rain_locations USING (location_id)
    UNION ALL
    SELECT basin_id, 'expected', date_trunc('hour', ts), precip_expected_mm
    FROM rain_forecast_ingest
)
SELECT gauges.*,
       coalesce(sum(precip_mm) FILTER (series = 'expected'), 0) AS precip_expected_mm,
       coalesce(sum(precip_mm) FILTER (series = 'precip_south'), 0) AS precip_south,
       coalesce(sum(precip_mm) FILTER (series = 'precip_east'), 0) AS precip_east,
       coalesce(sum(precip_mm) FILTER (series = 'precip_north'), 0) AS precip_north,
       coalesce(sum(precip_mm) FILTER (series = 'precip_west'), 0) AS precip_west
FROM gauges LEFT JOIN rain USING (basin_id, ts)
GROUP BY ALL
