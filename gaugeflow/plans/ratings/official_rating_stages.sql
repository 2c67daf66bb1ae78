-- The last point of each stage in each official table.
-- uses: official_rating_ingest
SELECT site_id, stage, arg_max(flow, point_no) AS flow
FROM official_rating_ingest
GROUP BY site_id, stage
