-- uses: stage_flow_pairs, rating_lines
WITH days AS (
    SELECT site_id, ts::DATE AS reading_date, count(*) AS n_pairs,
           exp(avg(ln(flow) - intercept - slope * ln(stage))) AS flow_ratio
    FROM stage_flow_pairs JOIN rating_lines USING (site_id, segment)
    GROUP BY ALL
)
SELECT d.*, p.flow_ratio AS previous_ratio
FROM days d LEFT JOIN days p ON p.site_id = d.site_id AND p.reading_date = d.reading_date - 1
