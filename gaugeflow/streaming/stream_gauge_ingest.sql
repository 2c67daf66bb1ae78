-- uses: newest_gauge_points, station_series
SELECT basin_id, series, ts, value, fetched_at, payload_id
FROM newest_gauge_points JOIN station_series USING (site_id, code)
