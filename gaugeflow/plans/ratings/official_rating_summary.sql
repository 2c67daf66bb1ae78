-- uses: official_rating_ingest, official_rating_stages
WITH steps AS (
    SELECT site_id, flow < lag(flow) OVER (PARTITION BY site_id ORDER BY stage) AS falls
    FROM official_rating_stages
)
SELECT site_id, count(*) AS n_points, min(stage) AS stage_min, max(stage) AS stage_max,
       list(stage ORDER BY point_no) FILTER (point_no <= 3) AS first_stages,
       list(flow ORDER BY point_no) FILTER (point_no <= 3) AS first_flows,
       count(*) - count(DISTINCT stage) AS n_repeated, n_falling
FROM official_rating_ingest
JOIN (SELECT site_id, count(*) FILTER (falls) AS n_falling FROM steps GROUP BY ALL) USING (site_id)
GROUP BY site_id, n_falling
