SELECT
    file_id,
    coalesce(files.short_day, DATE '2026-01-01') AS short_day,
    files.short_day IS NULL AS short_fallback,
    if(iso_text = '', DATE '2026-01-01', files.iso_day) AS iso_day,
    loja,
    strict_loja
FROM listed_files AS files
