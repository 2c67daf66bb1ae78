-- uses: rain_hourly_utc, gauge_hourly_means
WITH rain AS (
    SELECT * FROM rain_hourly_utc WHERE series = 'precip_south'
), flows AS (
    SELECT * FROM gauge_hourly_means WHERE series = 'outlet_flow'
), wet AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY basin_id ORDER BY ts) + INTERVAL 6 HOUR AS begins
    FROM rain
    WHERE precip_mm > 0
), storms AS (
    SELECT basin_id, min(ts) AS start_ts, max(ts) AS last_ts, sum(precip_mm) AS storm_mm
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY basin_id ORDER BY ts) AS n FROM wet)
    GROUP BY basin_id, n
), peaks AS (
    SELECT *,
           (SELECT coalesce(sum(precip_mm), 0) FROM rain r
            WHERE r.basin_id = s.basin_id AND ts >= start_ts - INTERVAL 72 HOUR AND ts < start_ts
           ) AS saturation_before,
           (SELECT value FROM flows f
            WHERE f.basin_id = s.basin_id AND ts = start_ts - INTERVAL 1 HOUR) AS flow_before,
           (SELECT max(value) FROM flows f
            WHERE f.basin_id = s.basin_id AND ts BETWEEN start_ts AND last_ts + INTERVAL 24 HOUR
           ) AS peak_flow
    FROM storms s
)
SELECT *, date_diff('hour', start_ts, (
    SELECT min(ts) FROM flows f
    WHERE f.basin_id = p.basin_id AND ts >= start_ts AND value >= peak_flow - 1e-9
))::INTEGER AS hours_to_peak
FROM peaks p
