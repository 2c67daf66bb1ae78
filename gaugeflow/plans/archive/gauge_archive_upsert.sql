-- uses: current_readings, newest_gauge_points
SELECT site_id, code, ts,
       if(n.fetched_at IS NULL OR n.fetched_at < s.fetched_at, s.value, n.value) AS value,
       greatest(s.fetched_at, n.fetched_at) AS fetched_at,
       CASE WHEN s.fetched_at IS NULL THEN 'inserted'
            WHEN n.fetched_at IS NULL THEN 'untouched'
            WHEN n.fetched_at < s.fetched_at THEN 'stale'
            WHEN n.value IS NOT DISTINCT FROM s.value THEN 'confirmed'
            ELSE 'updated' END AS outcome
FROM current_readings s FULL JOIN newest_gauge_points n USING (site_id, code, ts)
