SELECT
    file_id, row_idx, item_id,
    list_sort(list_distinct([
        if(item_id IS NULL, 'no_item', NULL),
        if(data_contagem IS NULL, 'bad_time', NULL),
        if(list_count([qtd_wms, qtd_fisico, qtd_dif]) < 3, 'bad_quantity', NULL),
        if(least(qtd_wms, qtd_fisico) < 0, 'negative_stock', NULL),
        if(abs(qtd_fisico - qtd_wms - qtd_dif) > 0.0005, 'dif_mismatch', NULL)
    ])) AS reasons
FROM typed_count_lines SEMI JOIN filled_count_lines USING (file_id, row_idx)
WHERE len(reasons) > 0
