SELECT
    *,
    qtd_wms - qtd_erp AS qtd_dif,
    coalesce(round_even(reported_dif * 100, 0) <> round_even(qtd_dif * 100, 0), true)
        AS flag_inconsistencia
FROM (
    SELECT
        file_id, row_idx,
        coalesce(erp[1], 0) AS qtd_erp, coalesce(wms[1], 0) AS qtd_wms, dif[1] AS reported_dif
    FROM typed_recon_records
    WHERE source = 'lines'
)
