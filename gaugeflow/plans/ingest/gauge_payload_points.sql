-- uses: gauge_response_points
SELECT payload_id, code, point_index, site_id, ts, value, fetched_at
FROM gauge_response_points
WHERE ts IS NOT NULL
