WITH cells AS (
    SELECT 'gsheet' AS kind, file_id, name AS column_name
    FROM (UNPIVOT count_lines ON COLUMNS(* EXCLUDE (file_id, row_idx)))
    WHERE value IN (SELECT raw FROM readings)
    UNION ALL
    SELECT 'xlsx', file_id, column_name FROM column_cells WHERE header = 'found' AND raw IS NOT NULL
)
SELECT
    column_name,
    count(DISTINCT file_id) AS files,
    count(*) AS filled_cells,
    (SELECT count(DISTINCT file_id) FROM count_folder_rows) AS total_files,
    (SELECT count(*) FROM count_folder_rows) AS total_rows
FROM cells JOIN live_files USING (file_id, kind)
WHERE folder = 'counts'
GROUP BY column_name
