SELECT
    file_id,
    CASE
        WHEN file_id NOT IN (SELECT file_id FROM headers WHERE header = 'fixed') THEN 'no_header'
        WHEN accepted THEN 'accepted'
        ELSE 'missing_columns'
    END AS status,
    list_filter(['item_id', 'qtd_dif', 'qtd_erp', 'qtd_wms'], lambda c: c NOT IN names)
        AS missing_required,
    list_filter(['descricao', 'id', 'motivo', 'status', 'valor_dif'], lambda c: c NOT IN names)
        AS absent_optional,
    (
        SELECT count(DISTINCT row_idx)
        FROM filled_grid_cells AS cells
        WHERE cells.file_id = daily_files.file_id AND row_idx > 1
    ) AS data_rows
FROM daily_files
