-- uses: official_rating_ingest, rating_formulas
SELECT site_id, origin, count(*) AS n_points, avg(estimate / flow) AS mean_ratio,
       min(estimate / flow) AS min_ratio, max(estimate / flow) AS max_ratio
FROM (
    SELECT *, if(stage <= breakpoint, low_a * stage ^ low_b, high_a * stage ^ high_b * continuity)
                  AS estimate
    FROM official_rating_ingest JOIN rating_formulas USING (site_id)
    WHERE stage > 0 AND flow > 0
)
WHERE isfinite(estimate)
GROUP BY site_id, origin
