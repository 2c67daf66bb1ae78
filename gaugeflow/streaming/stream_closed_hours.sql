-- uses: gauge_copies
WITH counted AS (
    SELECT *, date_trunc('hour', ts) + INTERVAL 3 HOUR AS deadline
    FROM gauge_copies
    WHERE fetched_at <= deadline AND deadline < (SELECT max(fetched_at) FROM gauge_copies)
    QUALIFY row_number() OVER (
        PARTITION BY site_id, code, ts ORDER BY fetched_at, value DESC NULLS LAST) = 1
)
SELECT site_id, code, date_trunc('hour', ts) AS ts, avg(value) AS value, count(value) AS n_readings
FROM counted
GROUP BY ALL
