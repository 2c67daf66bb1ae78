-- uses: hourly_feature_table, gauge_copies, station_series
WITH at_cutoff AS (
    SELECT * FROM gauge_copies
    WHERE fetched_at <= (SELECT max(fetched_at) FROM gauge_copies) - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY site_id, code, ts ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
), first_build AS (
    SELECT DISTINCT basin_id, date_trunc('hour', ts) AS ts, true AS built
    FROM at_cutoff JOIN station_series USING (site_id, code)
    WHERE series IN ('bridge_height', 'outlet_height') AND value IS NOT NULL
)
SELECT f.*, built IS NULL AS is_new
FROM hourly_feature_table f LEFT JOIN first_build USING (basin_id, ts)
