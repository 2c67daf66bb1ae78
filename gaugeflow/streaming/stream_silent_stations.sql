-- uses: gauge_copies
SELECT site_id, basin_id, site_role, max(ts) AS last_ts, max(fetched_at) AS last_fetched_at,
       coalesce(max(ts) + INTERVAL 120 HOUR < (SELECT max(fetched_at) FROM gauge_copies), true)
           AS silent
FROM stations LEFT JOIN (FROM gauge_copies WHERE code IN ('00060', '00065')) USING (site_id)
GROUP BY site_id, basin_id, site_role
