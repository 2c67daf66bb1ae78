-- Texts are rounded from the first 30 decimals of the binary value.
WITH newest AS (
    SELECT basin_id, CASE WHEN json_valid(body) THEN body END AS doc
    FROM published_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY basin_id ORDER BY published_at DESC, document_id DESC) = 1
), entries AS (
    SELECT basin_id, doc, name,
           try_cast(json_extract_string(doc, '/' || name || '/current') AS DOUBLE) AS now,
           try_cast(json_extract_string(doc, '/' || name || '/projected') AS DOUBLE) AS later
    FROM (SELECT *, unnest(json_keys(doc)) AS name FROM newest)
), cards AS (
    SELECT *, now * if(source_target IS NULL, 1, ratio) AS current_value,
           later * if(source_target IS NULL, 1, ratio) AS projected
    FROM entries JOIN board_targets ON name = coalesce(source_target, target)
    WHERE isfinite(now) AND isfinite(later)
)
SELECT basin_id, target, display_name, unit, current_value, projected,
       if(projected >= current_value, 'up', 'down') AS direction,
       if(contains(unit, 'ft'), printf('%.30f', current_value)::DECIMAL(38, 2)::VARCHAR,
                                printf('%.30f', current_value)::DECIMAL(38, 1)::VARCHAR)
           AS current_text,
       if(contains(unit, 'ft'), printf('%.30f', projected)::DECIMAL(38, 2)::VARCHAR,
                                printf('%.30f', projected)::DECIMAL(38, 1)::VARCHAR)
           AS projected_text,
       coalesce(nullif(json_extract_string(doc, '/timestamp'), ''), 'Just Now') AS last_update
FROM cards
