-- The offset of a day earlier is tried first, so a repeated clock time takes the earlier instant
-- and a skipped one moves forward.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc,
           try_strptime(json_extract_string(doc, '/timestamp'), '%Y-%m-%d %I:%M %p') AS clock,
           timezone('America/Chicago', clock) AS direct,
           timezone('America/Chicago', clock - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS by_old_offset
    FROM published_forecasts
), entries AS (
    SELECT *, unnest(['midstream_flow', 'bridge_flow_est', 'lake_height', 'outlet_flow']) AS target,
           timezone('UTC', if(
               timezone('America/Chicago', by_old_offset) = clock
                   OR timezone('America/Chicago', direct) <> clock,
               by_old_offset, direct)) AS ts
    FROM documents
    WHERE clock IS NOT NULL
), numbers AS (
    SELECT *, try_cast(json_extract_string(doc, '/' || target || '/current') AS DOUBLE) AS now,
           try_cast(json_extract_string(doc, '/' || target || '/projected') AS DOUBLE) AS later
    FROM entries
    WHERE json_type(doc, '/' || target) = 'OBJECT'
)
SELECT basin_id, target, ts, ts + INTERVAL 6 HOUR AS valid_ts,
       CASE WHEN isfinite(now) THEN now END AS current_value,
       CASE WHEN isfinite(later) THEN later END AS projected, document_id
FROM numbers
QUALIFY row_number() OVER (
    PARTITION BY basin_id, target, ts ORDER BY published_at DESC, document_id DESC) = 1
