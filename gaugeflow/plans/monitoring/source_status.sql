-- uses: gauge_payload_points, rain_responses, rain_response_entries, outlook_response_entries
WITH expected (kind, source_id) AS (
    SELECT 'gauge', site_id FROM stations
    UNION SELECT 'rain', location_id::VARCHAR FROM rain_locations
    UNION SELECT 'outlook', basin_id::VARCHAR FROM stations
), responses (kind, source_id, payload_id, fetched_at, readable) AS (
    SELECT 'gauge', site_id, payload_id, fetched_at, json_valid(body) FROM gauge_payloads
    UNION ALL
    SELECT 'rain', p.location_id::VARCHAR, payload_id, p.fetched_at,
           json_valid(body) AND (len(times) = len(amounts)) IS NOT FALSE
    FROM rain_payloads p JOIN rain_responses USING (payload_id)
    UNION ALL
    SELECT 'outlook', basin_id::VARCHAR, payload_id, fetched_at, json_valid(body)
    FROM outlook_payloads
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY kind, source_id) AS n_payloads
    FROM responses
    QUALIFY row_number() OVER (
        PARTITION BY kind, source_id ORDER BY fetched_at DESC, payload_id DESC) = 1
), points (kind, payload_id, n) AS (
    SELECT 'gauge', payload_id, count(*) FROM gauge_payload_points GROUP BY payload_id
    UNION ALL
    SELECT 'rain', payload_id, count(*) FROM rain_response_entries GROUP BY payload_id
    UNION ALL
    SELECT 'outlook', payload_id, count(*) FROM outlook_response_entries GROUP BY payload_id
)
SELECT kind, source_id, coalesce(n_payloads, 0) AS n_payloads, payload_id,
       timezone('UTC', fetched_at) AS fetched_at,
       CASE WHEN payload_id IS NULL THEN 'missing'
            WHEN readable IS NOT TRUE THEN 'malformed'
            WHEN n IS NULL THEN 'empty'
            ELSE 'ok' END AS status,
       coalesce(n, 0) AS n_points
FROM expected LEFT JOIN newest USING (kind, source_id) LEFT JOIN points USING (kind, payload_id)
