-- The least-squares line of log flow on log stage, for each segment with two stages or more.
-- uses: stage_flow_pairs
SELECT site_id, segment, regr_intercept(ln(flow), ln(stage)) AS intercept,
       regr_slope(ln(flow), ln(stage)) AS slope
FROM stage_flow_pairs
GROUP BY site_id, segment
HAVING count(DISTINCT stage) > 1
