SELECT
    loja,
    count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (kept IS NOT TRUE) AS expired_rows,
    count(*) FILTER (dt_inventario IS NULL) AS undated_rows,
    min(dt_inventario) FILTER (kept) AS first_kept,
    max(dt_inventario) FILTER (kept) AS last_kept
FROM (SELECT *, dt_inventario >= DATE '2025-01-01' AS kept FROM history)
GROUP BY loja
