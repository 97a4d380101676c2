SELECT
    almox,
    item_id,
    count(*) AS slot_count,
    count(*) FILTER (qtd_fisico > 0) AS stocked_slots,
    round(sum(qtd_fisico), 3) AS qtd_fisico,
    min(data_contagem) AS oldest_count,
    max(data_contagem) AS newest_count
FROM (
    FROM counts LEFT JOIN readings ON raw = situacao
    WHERE almox IS NOT NULL AND item_id IS NOT NULL AND qtd_fisico IS NOT NULL
        AND lower(code) IS DISTINCT FROM 'desconsiderado'
    QUALIFY row_number() OVER (
        PARTITION BY almox, endereco, item_id, lote
        ORDER BY data_contagem DESC, file_id DESC, row_idx DESC) = 1
)
GROUP BY almox, item_id
