-- uses: current_rain, newest_rain_entries
SELECT location_id, local_time,
       if(n.fetched_at IS NULL OR n.fetched_at < s.fetched_at, s.precip_mm, n.precip_mm)
           AS precip_mm,
       greatest(s.fetched_at, n.fetched_at) AS fetched_at,
       CASE WHEN s.fetched_at IS NULL THEN 'inserted'
            WHEN n.fetched_at IS NULL THEN 'untouched'
            WHEN n.fetched_at < s.fetched_at THEN 'stale'
            WHEN n.precip_mm IS NOT DISTINCT FROM s.precip_mm THEN 'confirmed'
            ELSE 'updated' END AS outcome
FROM current_rain s FULL JOIN newest_rain_entries n USING (location_id, local_time)
