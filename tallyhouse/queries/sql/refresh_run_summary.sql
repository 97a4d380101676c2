WITH saved AS (FROM saved_rows WHERE EXISTS (FROM daily_files WHERE accepted)),
merged AS (
    SELECT dt_inventario, id, loja, item_id FROM daily_rows
    UNION ALL
    SELECT dt_inventario, id, loja, item_id FROM saved ANTI JOIN daily_rows USING (dt_inventario)
)
SELECT
    (SELECT count(*) FROM daily_files) AS arquivos_encontrados,
    (SELECT count(*) FROM daily_files WHERE accepted) AS arquivos_processados,
    (SELECT count(*) FROM daily_rows) AS new_rows,
    (SELECT count(*) FROM saved SEMI JOIN daily_rows USING (dt_inventario)) AS replaced_rows,
    (SELECT count(*) FROM merged) - count(*) AS duplicate_rows,
    count(*) FILTER (kept IS NOT TRUE) AS expired_rows,
    count(*) FILTER (kept) AS linhas_finais,
    min(dt_inventario) FILTER (kept) AS data_min,
    max(dt_inventario) FILTER (kept) AS data_max
FROM (SELECT DISTINCT *, dt_inventario >= DATE '2025-01-01' AS kept FROM merged)
