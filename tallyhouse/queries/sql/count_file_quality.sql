SELECT
    file_id,
    count(*) AS row_count,
    count(*) - count(cells) AS blank_rows,
    count(cells) FILTER (data_contagem IS NULL) AS bad_time_rows,
    count(cells) FILTER (list_count([qtd_wms, qtd_fisico, qtd_dif]) < 3) AS bad_quantity_rows,
    count(cells) - count(DISTINCT cells) AS repeated_rows,
    count(data_contagem) FILTER (list_count([qtd_wms, qtd_fisico, qtd_dif]) = 3)
        / nullif(count(cells), 0) AS usable_share
FROM typed_count_lines
LEFT JOIN (
    SELECT file_id, row_idx, list_value(*COLUMNS(* EXCLUDE (file_id, row_idx))) AS cells
    FROM filled_count_lines
) USING (file_id, row_idx)
GROUP BY file_id
