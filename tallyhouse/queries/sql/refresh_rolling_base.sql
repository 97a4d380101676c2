WITH merged AS (
    SELECT * EXCLUDE (modified_at, file_id, row_idx)
    FROM daily_rows
    QUALIFY row_number() OVER (
        PARTITION BY dt_inventario, id, loja, item_id
        ORDER BY modified_at DESC, file_id DESC, row_idx DESC) = 1
    UNION ALL
    SELECT * EXCLUDE (line_no)
    FROM saved_rows ANTI JOIN daily_rows USING (dt_inventario)
    QUALIFY row_number() OVER (
        PARTITION BY dt_inventario, id, loja, item_id
        ORDER BY ingestion_ts DESC NULLS FIRST, line_no DESC) = 1
)
SELECT
    *,
    abs(qtd_dif) AS dif_abs,
    if(qtd_wms <> 0 AND qtd_dif IS NOT NULL, least(greatest(1 - dif_abs / qtd_wms, 0), 1), NULL)
        AS acuracia
FROM merged
WHERE dt_inventario >= DATE '2025-01-01' AND EXISTS (FROM daily_files WHERE accepted)
