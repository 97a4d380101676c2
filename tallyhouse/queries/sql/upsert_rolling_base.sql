WITH merged AS (
    FROM saved_rows
    UNION ALL BY NAME
    SELECT
        modified_at, file_id, row_idx,
        if(iso_text = '', DATE '2026-01-01', iso_day) AS dt_inventario,
        id, item_id, descricao, status, motivo,
        coalesce(erp[1], 0) AS qtd_erp,
        coalesce(wms[1], 0) AS qtd_wms,
        coalesce(wms[1], 0) - coalesce(erp[1], 0) AS qtd_dif,
        valor[1] AS valor_dif,
        strict_loja AS loja,
        TIMESTAMP '2026-01-01 06:00:00' AS ingestion_ts
    FROM typed_recon_records JOIN live_files USING (file_id)
    WHERE source = 'lines' AND folder = 'recon_iso' AND xlsx_typed
)
SELECT
    * EXCLUDE (line_no, modified_at, file_id, row_idx),
    abs(qtd_dif) AS dif_abs,
    if(qtd_wms <> 0 AND qtd_dif IS NOT NULL, least(greatest(1 - dif_abs / qtd_wms, 0), 1), NULL)
        AS acuracia
FROM merged
WHERE dt_inventario >= DATE '2025-01-01'
QUALIFY row_number() OVER (
    PARTITION BY dt_inventario, id, loja, item_id
    ORDER BY
        ingestion_ts DESC NULLS FIRST, line_no DESC NULLS FIRST,
        modified_at DESC, file_id DESC, row_idx DESC) = 1
