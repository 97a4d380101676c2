FROM (
    SELECT
        file_id,
        row_idx,
        unnest(['qtd_erp', 'qtd_wms', 'qtd_dif']) AS column_name,
        unnest([qtd_erp, qtd_wms, qtd_dif]) AS loaded_value,
        unnest([local_erp, local_wms, coalesce(dif[3], local_wms - local_erp)]) AS written_value
    FROM (
        SELECT
            *,
            coalesce(erp[3], wms[3] - dif[3], 0) AS local_erp,
            coalesce(wms[3], local_erp + dif[3], 0) AS local_wms
        FROM typed_recon_records
        WHERE source = 'lines'
    )
)
WHERE abs(loaded_value - written_value) > 0.0005
