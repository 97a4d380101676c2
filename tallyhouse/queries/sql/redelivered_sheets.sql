WITH sheets AS (
    SELECT file_id, list(cells ORDER BY cells) AS content, count(*) AS row_count
    FROM (
        SELECT file_id, list_value(*COLUMNS(* EXCLUDE (file_id, row_idx))) AS cells FROM count_lines
    )
    GROUP BY file_id
)
SELECT file_id, min(file_id) OVER twins AS first_file_id, count(*) OVER twins AS copies, row_count
FROM sheets
WINDOW twins AS (PARTITION BY content)
QUALIFY copies > 1
