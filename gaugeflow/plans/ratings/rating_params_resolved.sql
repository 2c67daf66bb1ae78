WITH newest AS (
    SELECT site_id, params_id,
           from_json(CASE WHEN json_valid(body) THEN body END, '{"piecewise_breakpoint": "DOUBLE",
               "low_flow": {"A": "DOUBLE", "B": "DOUBLE"},
               "high_flow": {"A": "DOUBLE", "B": "DOUBLE"}}') AS doc
    FROM rating_params
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY saved_at DESC, params_id DESC) = 1
), judged AS (
    SELECT *, isfinite(doc.low_flow.A) AND isfinite(doc.low_flow.B)
              AND isfinite(doc.high_flow.A) AND isfinite(doc.high_flow.B) AS usable
    FROM stations LEFT JOIN newest USING (site_id)
)
SELECT site_id,
       CASE WHEN usable THEN 'saved' WHEN params_id IS NULL THEN 'absent' ELSE 'broken' END
           AS origin,
       params_id,
       if(usable AND isfinite(doc.piecewise_breakpoint), doc.piecewise_breakpoint, 2.5)
           AS breakpoint,
       if(usable, doc.low_flow.A, 38.5) AS low_a, if(usable, doc.low_flow.B, 1.85) AS low_b,
       if(usable, doc.high_flow.A, 42.0) AS high_a, if(usable, doc.high_flow.B, 2.1) AS high_b
FROM judged
