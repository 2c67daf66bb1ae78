-- uses: hourly_feature_table
WITH cells AS (
    SELECT ts::DATE AS day, column_name, value
    FROM hourly_feature_table UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        headwater_height, tributary_flow, bridge_height, headwater_height_3h_ago,
        headwater_height_6h_ago, tributary_flow_3h_ago, tributary_flow_6h_ago, precip_south,
        precip_east, precip_north, precip_west, precip_south_saturation, seasonal_cycle,
        lake_headroom, midstream_flow, bridge_flow_est, lake_height, outlet_flow))
), samples AS (
    SELECT utc_date, column_name, value, if(day = utc_date, value, NULL) AS own,
           if(day < utc_date, value, NULL) AS earlier, day = utc_date AND value IS NULL AS missing
    FROM (SELECT DISTINCT day AS utc_date FROM cells)
    JOIN cells ON day BETWEEN utc_date - 5 AND utc_date
), placed AS (
    SELECT *, min(earlier) OVER whole - own > 1e-7 AS below,
           own - max(earlier) OVER whole > 1e-7 AS above,
           abs(count(own) OVER up_to / count(own) OVER whole
               - count(earlier) OVER up_to / count(earlier) OVER whole) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY utc_date, column_name),
           up_to AS (PARTITION BY utc_date, column_name ORDER BY value
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-7 FOLLOWING)
)
SELECT utc_date, column_name, count(own) AS n_day, count(*) FILTER (missing) AS n_null,
       count(earlier) AS n_earlier,
       if(n_day * n_earlier > 0, count(*) FILTER (below), NULL) AS n_below,
       if(n_day * n_earlier > 0, count(*) FILTER (above), NULL) AS n_above,
       if(n_day * n_earlier > 0, max(gap), NULL) AS distance
FROM placed
GROUP BY utc_date, column_name
