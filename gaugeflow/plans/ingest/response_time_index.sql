-- uses: gauge_payload_points, rain_response_entries
WITH responses AS (
    SELECT 'gauge_payloads' AS feed, payload_id, timezone('UTC', p.fetched_at) AS fetched, ts
    FROM gauge_payloads p LEFT JOIN gauge_payload_points USING (payload_id)
    UNION ALL
    SELECT 'rain_payloads', payload_id, timezone('UTC', p.fetched_at), local_time
    FROM rain_payloads p LEFT JOIN rain_response_entries USING (payload_id)
), days AS (
    SELECT feed, fetched::DATE AS fetch_date, count(DISTINCT payload_id) AS n_responses,
           min(ts) AS first_ts, max(ts) AS last_ts,
           max(max(fetched)) OVER (PARTITION BY feed) AS as_of
    FROM responses
    GROUP BY feed, fetch_date
)
SELECT * EXCLUDE (as_of), coalesce(if(
           feed = 'gauge_payloads',
           first_ts <= as_of AND last_ts >= as_of - INTERVAL 120 HOUR,
           first_ts::DATE <= as_of::DATE AND last_ts::DATE >= as_of::DATE - 5
       ), false) AS needed
FROM days
