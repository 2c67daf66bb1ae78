-- uses: gauge_response_points
SELECT payload_id, code, point_index, site_id, if(ts IS NULL, 'bad_time', 'bad_value') AS reason,
       raw_time, raw_value
FROM gauge_response_points SEMI JOIN stations USING (site_id)
WHERE code IN ('00060', '00065') AND (ts IS NULL OR value IS NULL)
UNION ALL
SELECT payload_id, '', -1, site_id, if(json_valid(body), 'unlisted_site', 'malformed'), NULL, NULL
FROM gauge_payloads
WHERE json_valid(body) IS NOT TRUE OR site_id NOT IN (SELECT site_id FROM stations)
