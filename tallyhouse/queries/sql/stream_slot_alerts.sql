SELECT
    almox, endereco, item_id, lote,
    data_contagem AS last_count,
    qtd_dif AS last_dif,
    lead(data_contagem) OVER newest_first AS previous_count,
    lead(qtd_dif) OVER newest_first AS previous_dif
FROM (
    FROM counts
    WHERE COLUMNS(['almox', 'endereco', 'item_id', 'qtd_dif']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY almox, endereco, item_id, lote, data_contagem
        ORDER BY file_id DESC, row_idx DESC) = 1
)
WINDOW newest_first AS (PARTITION BY almox, endereco, item_id, lote ORDER BY data_contagem DESC)
QUALIFY row_number() OVER newest_first = 1 AND last_dif <> 0 AND previous_dif <> 0
