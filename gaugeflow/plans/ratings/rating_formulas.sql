-- Each station's parameters with the factor that makes its high segment meet the low one.
-- uses: rating_params_resolved
SELECT *, if(high_a * breakpoint ^ high_b = 0, 1,
             (low_a * breakpoint ^ low_b) / (high_a * breakpoint ^ high_b)) AS continuity
FROM stations JOIN rating_params_resolved USING (site_id)
