-- The curves fitted to landed gauge responses, without their JSON documents.
-- uses: newest_gauge_points
WITH pairs AS (
    SELECT site_id, h.value AS stage, q.value AS flow,
           median(h.value) OVER (PARTITION BY site_id) AS breakpoint, stage <= breakpoint AS low
    FROM newest_gauge_points h JOIN newest_gauge_points q USING (site_id, ts)
    WHERE h.code = '00065' AND q.code = '00060' AND h.value > 0 AND q.value > 0
), fits AS (
    SELECT site_id, low, exp(regr_intercept(ln(flow), ln(stage))) AS a,
           regr_slope(ln(flow), ln(stage)) AS b
    FROM pairs
    GROUP BY site_id, low
    HAVING count(DISTINCT stage) > 1
), sites AS (
    SELECT site_id, count(*) AS n_pairs, min(stage) AS stage_min, max(stage) AS stage_max,
           breakpoint
    FROM pairs
    GROUP BY site_id, breakpoint
)
SELECT sites.*, l.a AS low_a, l.b AS low_b, h.a AS high_a, h.b AS high_b
FROM sites
LEFT JOIN (FROM fits WHERE low) l USING (site_id)
LEFT JOIN (FROM fits WHERE NOT low) h USING (site_id)
