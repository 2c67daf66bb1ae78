-- The copy that counts for each site, code and time.
-- uses: gauge_copies
SELECT * FROM gauge_copies
QUALIFY row_number() OVER (
    PARTITION BY site_id, code, ts ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
