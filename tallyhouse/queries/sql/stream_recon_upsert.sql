SELECT
    dt_inventario, id, loja, item_id, file_id, row_idx, qtd_erp, qtd_wms, qtd_dif,
    if(qtd_wms <> 0, least(greatest(1 - abs(qtd_dif) / qtd_wms, 0), 1), NULL) AS acuracia
FROM dated_recon_rows
QUALIFY row_number() OVER (
    PARTITION BY dt_inventario, id, loja, item_id
    ORDER BY modified_at DESC, file_id DESC, row_idx DESC) = 1
