-- uses: newest_rain_entries
WITH today AS (SELECT timezone('UTC', max(fetched_at))::DATE FROM rain_payloads)
SELECT basin_id, local_time,
       max(precip_mm) FILTER (series = 'precip_south') AS precip_south,
       max(precip_mm) FILTER (series = 'precip_east') AS precip_east,
       max(precip_mm) FILTER (series = 'precip_north') AS precip_north,
       max(precip_mm) FILTER (series = 'precip_west') AS precip_west
FROM newest_rain_entries JOIN rain_locations USING (location_id)
WHERE local_time::DATE BETWEEN (FROM today) - 5 AND (FROM today)
GROUP BY basin_id, local_time
