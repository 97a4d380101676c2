SELECT
    file_id,
    kind,
    CASE
        WHEN kind = 'unknown' THEN 'unknown_kind'
        WHEN kind = 'gsheet' THEN if(n IS NULL, 'no_content', 'loaded')
        WHEN file_id NOT IN (SELECT file_id FROM sheet_rows) THEN 'no_content'
        WHEN file_id NOT IN (SELECT file_id FROM found_headers) THEN 'no_header'
        WHEN n IS NULL THEN 'empty'
        ELSE 'loaded'
    END AS status,
    coalesce(n, 0) AS data_rows
FROM live_files
LEFT JOIN (SELECT file_id, kind, count(*) AS n FROM count_records GROUP BY ALL)
    USING (file_id, kind)
WHERE folder = 'counts'
