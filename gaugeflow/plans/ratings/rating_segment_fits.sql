-- uses: stage_flow_pairs, rating_lines
SELECT site_id, segment, breakpoint, count(*) AS n_pairs, min(stage) AS stage_min,
       max(stage) AS stage_max, exp(intercept) AS a, slope AS b,
       exp(sqrt(avg((ln(flow) - intercept - slope * ln(stage)) ^ 2))) AS error_factor
FROM stage_flow_pairs LEFT JOIN rating_lines USING (site_id, segment)
GROUP BY site_id, segment, breakpoint, intercept, slope
