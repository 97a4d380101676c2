SELECT
    file_id, row_idx, dt_inventario, loja, id, item_id,
    erp[2] AS qtd_erp, wms[2] AS qtd_wms, dif[2] AS qtd_dif
FROM dated_recon_rows
QUALIFY rank() OVER (PARTITION BY dt_inventario, loja ORDER BY modified_at DESC, file_id DESC) = 1
