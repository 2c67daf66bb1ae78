-- uses: gauge_hourly_means
WITH known AS (SELECT * FROM gauge_hourly_means WHERE value IS NOT NULL)
SELECT h.basin_id, h.series, h.ts, coalesce(e.value, l.value) AS value,
       CASE WHEN h.value IS NOT NULL THEN 'observed'
            WHEN e.value IS NOT NULL THEN 'forward'
            WHEN l.value IS NOT NULL THEN 'backward'
            ELSE 'none' END AS fill_kind,
       coalesce(e.ts, l.ts) AS source_ts
FROM gauge_hourly_means h
ASOF LEFT JOIN known e ON h.basin_id = e.basin_id AND h.series = e.series AND h.ts >= e.ts
ASOF LEFT JOIN known l ON h.basin_id = l.basin_id AND h.series = l.series AND h.ts <= l.ts
