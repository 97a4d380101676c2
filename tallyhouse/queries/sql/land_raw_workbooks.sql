SELECT
    file_id,
    file_name,
    octet_length(content) AS size_bytes,
    sha256(content) AS sha256,
    first(file_id) OVER (PARTITION BY content ORDER BY modified_at, file_id) AS first_file_id
FROM live_files JOIN legacy_workbooks USING (file_id)
WHERE content IS NOT NULL
