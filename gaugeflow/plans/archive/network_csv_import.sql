WITH files AS (
    SELECT file_id, basin_id, exported_at, regexp_split_to_array(body, '\r?\n') AS lines
    FROM network_files
), lines AS (
    SELECT * EXCLUDE (lines), split(lines[1], ',') AS header, split(unnest(lines), ',') AS cells,
           generate_subscripts(lines, 1) AS line_no
    FROM files
), cells AS (
    SELECT * EXCLUDE (header, cells), cells[1] AS clock, unnest(header) AS series,
           unnest(cells) AS cell, generate_subscripts(header, 1) AS column_no
    FROM lines
    WHERE line_no > 1 AND regexp_full_match(
        cells[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
)
SELECT basin_id, series,
       timezone('UTC', try_cast(
           if(regexp_matches(clock[20:], '[Z+-]'), clock, clock || 'Z') AS TIMESTAMPTZ)) AS ts,
       try_cast(cell AS DOUBLE) AS value, file_id
FROM cells
WHERE column_no > 1 AND (ends_with(series, '_flow') OR ends_with(series, '_height'))
  AND ts IS NOT NULL AND isfinite(value)
  AND regexp_full_match(cell, ' *[+-]?[\d.]+([eE][+-]?\d+)? *')
QUALIFY row_number() OVER (PARTITION BY basin_id, series, ts
    ORDER BY exported_at DESC, file_id DESC, line_no DESC, column_no DESC) = 1
