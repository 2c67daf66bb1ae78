-- uses: outlook_response_entries
SELECT basin_id, ts, precip_expected_mm, fetched_at
FROM outlook_response_entries
QUALIFY row_number() OVER (
    PARTITION BY basin_id, ts ORDER BY fetched_at DESC, payload_id DESC, place DESC) = 1
