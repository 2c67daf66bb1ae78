-- uses: rain_forecast_vintages
WITH newest AS (
    SELECT basin_id, fetched_at,
           epoch(start_ts - date_trunc('hour', fetched_at)) / 3600 AS opens,
           epoch(end_ts - date_trunc('hour', fetched_at)) / 3600 AS closes,
           coalesce(precip_expected_mm, 0) / (closes - opens) AS rate
    FROM rain_forecast_vintages
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY basin_id)
)
SELECT basin_id, fetched_at,
       sum(rate * greatest(least(closes, 6) - greatest(opens, 0), 0)) AS next_6h_mm,
       sum(rate * greatest(least(closes, 24) - greatest(opens, 0), 0)) AS next_24h_mm,
       sum(rate * greatest(least(closes, 72) - greatest(opens, 0), 0)) AS next_72h_mm
FROM newest
GROUP BY basin_id, fetched_at
