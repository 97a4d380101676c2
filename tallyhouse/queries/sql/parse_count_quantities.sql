SELECT
    file_id, row_idx,
    wms.local_number AS qtd_wms, found.local_number AS qtd_fisico, dif.local_number AS qtd_dif,
    list_count([wms.raw, found.raw, dif.raw])
        - list_count([wms.local_number, found.local_number, dif.local_number]) AS unreadable
FROM count_lines AS lines
LEFT JOIN readings AS wms ON wms.raw = lines.qtd_wms
LEFT JOIN readings AS found ON found.raw = lines.qtd_fisico
LEFT JOIN readings AS dif ON dif.raw = lines.qtd_dif
