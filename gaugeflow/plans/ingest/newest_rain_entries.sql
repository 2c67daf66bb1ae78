-- The entry that counts for each location and clock time.
-- uses: rain_response_entries
SELECT * FROM rain_response_entries
QUALIFY row_number() OVER (
    PARTITION BY location_id, local_time ORDER BY fetched_at DESC, payload_id DESC, place DESC) = 1
