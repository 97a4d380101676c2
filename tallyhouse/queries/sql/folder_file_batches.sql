SELECT
    folder,
    (place - 1) // 450 + 1 AS batch_no,
    count(*) AS files,
    arg_min(file_id, place) AS first_file_id,
    arg_max(file_id, place) AS last_file_id,
    arg_min(modified_at, place) AS first_modified,
    arg_max(modified_at, place) AS last_modified
FROM (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY modified_at, file_id) AS place
    FROM live_files
)
GROUP BY ALL
