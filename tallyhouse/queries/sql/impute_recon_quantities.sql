SELECT
    file_id, row_idx, qtd_erp, qtd_wms, qtd_dif,
    if(erp[2] IS NULL, if(wms[2] - dif[2] IS NULL, 'zero', 'derived'), 'given') AS erp_source,
    if(wms[2] IS NULL, if(dif[2] IS NULL, 'zero', 'derived'), 'given') AS wms_source,
    if(dif[2] IS NULL, 'derived', 'given') AS dif_source
FROM typed_recon_records
WHERE source = 'lines'
