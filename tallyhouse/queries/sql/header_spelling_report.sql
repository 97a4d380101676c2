SELECT
    folder, column_name, heading,
    count(DISTINCT file_id) AS files,
    count(raw) AS filled_cells,
    min(modified_at) AS first_seen,
    max(modified_at) AS last_seen,
    row_number() OVER (PARTITION BY folder, column_name ORDER BY files DESC, heading) = 1 AS is_main
FROM column_cells JOIN live_files USING (file_id)
WHERE header = 'found'
GROUP BY folder, column_name, heading
