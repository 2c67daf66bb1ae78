-- The point that counts for each site, code and time.
-- uses: gauge_payload_points
SELECT * FROM gauge_payload_points
QUALIFY row_number() OVER (
    PARTITION BY site_id, code, ts ORDER BY fetched_at DESC, payload_id DESC, point_index DESC) = 1
