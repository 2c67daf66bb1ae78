-- uses: rating_params_resolved, rating_segment_fits
WITH joined AS (
    SELECT p, l, h, l.b IS NOT NULL AND h.b IS NOT NULL AS fitted
    FROM rating_params_resolved p
    LEFT JOIN rating_segment_fits l ON l.site_id = p.site_id AND l.segment = 'low'
    LEFT JOIN rating_segment_fits h ON h.site_id = p.site_id AND h.segment = 'high'
)
SELECT p.site_id, if(fitted, 'fitted', p.origin) AS origin,
       coalesce(l.n_pairs, 0) + coalesce(h.n_pairs, 0) AS n_pairs,
       if(fitted, l.breakpoint, p.breakpoint) AS breakpoint,
       if(fitted, l.a, p.low_a) AS low_a, if(fitted, l.b, p.low_b) AS low_b,
       if(fitted, h.a, p.high_a) AS high_a, if(fitted, h.b, p.high_b) AS high_b
FROM joined
