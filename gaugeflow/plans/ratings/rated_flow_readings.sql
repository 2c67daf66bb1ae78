-- uses: current_readings, rating_formulas
SELECT * REPLACE (CASE WHEN isfinite(flow_est) THEN flow_est END AS flow_est)
FROM (
    SELECT site_id, ts, value AS stage,
           CASE WHEN value IS NULL OR value <= 0 THEN 'none'
                WHEN value <= breakpoint THEN 'low'
                ELSE 'high' END AS segment,
           CASE segment WHEN 'none' THEN 0
                        WHEN 'low' THEN low_a * value ^ low_b
                        ELSE high_a * value ^ high_b * continuity END AS flow_est
    FROM current_readings JOIN rating_formulas USING (site_id)
    WHERE code = '00065' AND site_role <> 'lake'
)
