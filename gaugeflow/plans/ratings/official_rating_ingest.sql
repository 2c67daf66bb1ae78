WITH downloads AS (
    SELECT site_id, download_id,
           list_filter(regexp_split_to_array(body, '\r?\n'),
                       lambda line: line <> '' AND NOT starts_with(line, '#')) AS lines,
           fetched_at
    FROM rating_downloads
), newest AS (
    SELECT *, split(lines[1], chr(9)) AS header, list_has_all(header, ['INDEP', 'DEP']) AS named
    FROM downloads
    WHERE len(header) >= 2
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY fetched_at DESC, download_id DESC) = 1
), lines AS (
    SELECT site_id, download_id, split(unnest(lines), chr(9)) AS cells,
           generate_subscripts(lines, 1) AS line_no,
           if(named, list_position(header, 'INDEP'), 1) AS stage_at,
           if(named, list_position(header, 'DEP'), 2) AS flow_at
    FROM newest
)
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY line_no))::INTEGER AS point_no,
       try_cast(cells[stage_at] AS DOUBLE) AS stage, try_cast(cells[flow_at] AS DOUBLE) AS flow,
       download_id
FROM lines
WHERE line_no > 1 AND isfinite(stage) AND isfinite(flow)
  AND regexp_full_match(cells[stage_at], ' *[+-]?[\d.]+([eE][+-]?\d+)? *')
  AND regexp_full_match(cells[flow_at], ' *[+-]?[\d.]+([eE][+-]?\d+)? *')
