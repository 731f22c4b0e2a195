WITH sources AS $source_errors
SELECT
    landed_name AS table_name,
    later.row_count AS offered_rows,
    later.error_count,
    later.accepted AS replaced,
    CASE WHEN later.accepted THEN later.row_count WHEN earlier.accepted THEN earlier.row_count END AS rows_after
FROM sources AS earlier
JOIN sources AS later USING (landed_name)
WHERE earlier.table_name LIKE 'raw%' AND later.table_name NOT LIKE 'raw%'
