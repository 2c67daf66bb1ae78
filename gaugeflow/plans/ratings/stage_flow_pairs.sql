-- uses: current_readings
SELECT site_id, ts, h.value AS stage, q.value AS flow,
       median(h.value) OVER (PARTITION BY site_id) AS breakpoint,
       if(stage <= breakpoint, 'low', 'high') AS segment
FROM current_readings h JOIN current_readings q USING (site_id, ts)
WHERE h.code = '00065' AND q.code = '00060' AND h.value > 0 AND q.value > 0
