SELECT
    'new' AS origin, NULL AS line_no, file_id, row_idx, dt_inventario, loja, id, item_id,
    erp[2] AS qtd_erp, wms[2] AS qtd_wms, dif[2] AS qtd_dif
FROM dated_recon_rows
UNION ALL
SELECT 'saved', line_no, NULL, NULL, dt_inventario, loja, id, item_id, qtd_erp, qtd_wms, qtd_dif
FROM history ANTI JOIN dated_recon_rows USING (dt_inventario)
