-- uses: gauge_copies
WITH fetches AS (
    SELECT site_id, code, ts, fetched_at, max(value) AS value, count(*) AS n
    FROM gauge_copies
    GROUP BY site_id, code, ts, fetched_at
), readings AS (
    SELECT site_id, code, sum(n) AS n, first(value ORDER BY fetched_at) AS original,
           last(value ORDER BY fetched_at) AS final,
           (epoch_us(min(fetched_at)) - epoch_us(ts)) / 1e6 AS delay
    FROM fetches
    GROUP BY site_id, code, ts
)
SELECT site_id, code, sum(n)::BIGINT AS n_rows, count(*) AS n_readings,
       count(*) FILTER (original IS DISTINCT FROM final) AS n_revised,
       max(abs(final - original)) AS max_revision, avg(delay) AS mean_delay_seconds,
       max(delay) AS max_delay_seconds, count(*) FILTER (delay > 120 * 3600) AS n_beyond_refetch
FROM readings
GROUP BY site_id, code
