-- uses: rating_segment_fits
WITH steps AS (
    SELECT site_id, l, h, unnest(range(200))::INTEGER AS point_index
    FROM rating_segment_fits l JOIN rating_segment_fits h USING (site_id)
    WHERE l.segment = 'low' AND h.segment = 'high' AND l.b IS NOT NULL AND h.b IS NOT NULL
), points AS (
    SELECT site_id, point_index,
           l.stage_min + point_index * (h.stage_max - l.stage_min) / 199 AS stage,
           l.a * stage ^ l.b AS low, h.a * stage ^ h.b AS high
    FROM steps
)
SELECT site_id, point_index, stage, CASE WHEN isfinite(low) THEN low END AS low_flow,
       CASE WHEN isfinite(high) THEN high END AS high_flow
FROM points
