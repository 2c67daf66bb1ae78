-- uses: current_readings, gauge_copies
SELECT * FROM current_readings JOIN (
    SELECT site_id, code, ts, min(fetched_at) AS first_fetched_at, count(*) AS n_rows
    FROM gauge_copies
    GROUP BY ALL
) USING (site_id, code, ts)
