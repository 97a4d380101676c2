WITH sides AS (
    SELECT dt_inventario, id, loja, item_id, true AS is_old, qtd_wms AS wms, qtd_dif AS dif
    FROM history SEMI JOIN dated_recon_rows USING (dt_inventario)
    QUALIFY row_number() OVER (
        PARTITION BY dt_inventario, id, loja, item_id
        ORDER BY ingestion_ts DESC NULLS FIRST, line_no DESC) = 1
    UNION ALL
    SELECT dt_inventario, id, loja, item_id, false, wms[2], dif[2]
    FROM dated_recon_rows
    QUALIFY row_number() OVER (
        PARTITION BY dt_inventario, id, loja, item_id
        ORDER BY modified_at DESC, file_id DESC, row_idx DESC) = 1
)
SELECT
    dt_inventario, id, loja, item_id,
    CASE
        WHEN count(*) = 1 THEN if(bool_or(is_old), 'removed', 'added')
        WHEN count(wms) = 1 OR max(wms) - min(wms) > 0.0005 THEN 'changed'
        WHEN count(dif) = 1 OR max(dif) - min(dif) > 0.0005 THEN 'changed'
        ELSE 'same'
    END AS change,
    max(wms) FILTER (is_old) AS old_wms,
    max(dif) FILTER (is_old) AS old_dif,
    max(wms) FILTER (NOT is_old) AS new_wms,
    max(dif) FILTER (NOT is_old) AS new_dif
FROM sides
GROUP BY dt_inventario, id, loja, item_id
