SELECT
    almox, endereco, item_id, lote, count_day,
    count(*) AS attempts,
    first(qtd_dif ORDER BY data_contagem) AS first_dif,
    last(qtd_dif ORDER BY data_contagem) AS last_dif,
    date_diff('second', min(data_contagem), max(data_contagem)) AS seconds_between,
    CASE
        WHEN last_dif = 0 THEN if(first_dif = 0, 'clean', 'cleared')
        WHEN first_dif = 0 THEN 'appeared'
        ELSE if(first_dif = last_dif, 'confirmed', 'changed')
    END AS outcome
FROM (
    FROM counts
    WHERE COLUMNS(['almox', 'endereco', 'item_id', 'qtd_dif']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY almox, endereco, item_id, lote, data_contagem
        ORDER BY file_id DESC, row_idx DESC) = 1
)
GROUP BY almox, endereco, item_id, lote, count_day
HAVING attempts > 1
