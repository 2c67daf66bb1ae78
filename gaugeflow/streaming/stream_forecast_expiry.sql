-- uses: gauge_copies
WITH fetches AS (
    SELECT basin_id, fetched_at,
           max(date_trunc('hour', ts)) OVER (PARTITION BY basin_id ORDER BY fetched_at) AS newest
    FROM gauge_copies JOIN stations USING (site_id)
    WHERE site_role IN ('bridge', 'outlet') AND code = '00065' AND value IS NOT NULL
), forecasts AS (
    SELECT basin_id, newest AS ts, min(fetched_at) AS issued_at,
           newest + INTERVAL 6 HOUR AS valid_ts,
           lead(min(fetched_at)) OVER (PARTITION BY basin_id ORDER BY newest) AS renewed_at
    FROM fetches
    GROUP BY basin_id, newest
)
SELECT basin_id, ts, issued_at, valid_ts, greatest(valid_ts, issued_at) AS expired_at, renewed_at,
       (epoch_us(ended_at) - epoch_us(expired_at)) / 1e6 AS expired_seconds
FROM (
    SELECT *, coalesce(renewed_at, (SELECT max(fetched_at) FROM gauge_copies)) AS ended_at
    FROM forecasts
)
WHERE valid_ts < ended_at
