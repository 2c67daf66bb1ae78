-- The offset of a day earlier is tried first, so a repeated clock time takes the earlier instant
-- and a skipped one moves forward.
-- uses: current_rain
WITH candidates AS (
    SELECT *, timezone(time_zone, local_time) AS direct,
           timezone(time_zone, local_time - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS by_old_offset
    FROM current_rain JOIN rain_locations USING (location_id)
), placed AS (
    SELECT location_id, basin_id, series, precip_mm,
           date_trunc('hour', timezone('UTC', if(
               timezone(time_zone, by_old_offset) = local_time
                   OR timezone(time_zone, direct) <> local_time,
               by_old_offset, direct))) AS ts
    FROM candidates
), grid AS (
    SELECT location_id, basin_id, series,
           unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM placed
    GROUP BY location_id, basin_id, series
)
SELECT location_id, ts, basin_id, series, coalesce(sum(precip_mm), 0) AS precip_mm,
       count(precip_mm) AS n_readings
FROM grid LEFT JOIN placed USING (location_id, basin_id, series, ts)
GROUP BY location_id, ts, basin_id, series
