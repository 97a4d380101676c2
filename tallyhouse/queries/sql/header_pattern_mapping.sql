SELECT
    raw AS heading,
    folded,
    coalesce(target, folded) AS column_name,
    target IS NOT NULL AS matched,
    count(DISTINCT file_id) AS files
FROM (
    SELECT
        *,
        CASE
            WHEN folded SIMILAR TO 'qtd._erp?' THEN 'qtd_erp'
            WHEN folded SIMILAR TO 'qtd._wms?' THEN 'qtd_wms'
            WHEN folded SIMILAR TO 'qtd._dif.?' THEN 'qtd_dif'
            WHEN folded SIMILAR TO 'valor_dif.?' THEN 'valor_dif'
            WHEN folded = 'item' THEN 'item_id'
            WHEN folded IN ('status', 'id', 'descricao', 'motivo') THEN folded
        END AS target
    FROM filled_grid_cells JOIN live_files USING (file_id)
    WHERE folder = 'recon' AND row_idx = 1
)
GROUP BY ALL
