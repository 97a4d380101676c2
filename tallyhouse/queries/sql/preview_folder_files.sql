SELECT
    folder,
    row_number() OVER (PARTITION BY folder ORDER BY modified_at, file_id) AS place,
    file_id,
    file_name,
    modified_at
FROM live_files
QUALIFY place <= 5
