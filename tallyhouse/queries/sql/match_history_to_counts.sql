WITH counted AS (
    SELECT loja, item_id, count_day, count(*) AS slots, round(sum(qtd_fisico), 3) AS qtd_fisico
    FROM (
        FROM counts JOIN live_files USING (file_id)
        WHERE qtd_fisico IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY loja, count_day, almox, endereco, item_id, lote
            ORDER BY data_contagem DESC, file_id DESC, row_idx DESC) = 1
    )
    GROUP BY loja, item_id, count_day
)
SELECT
    line_no, dt_inventario, history.loja, history.item_id, qtd_erp, qtd_wms, count_day,
    coalesce(slots, 0) AS slot_count, qtd_fisico
FROM history
LEFT JOIN counted
    ON counted.loja = history.loja AND counted.item_id = history.item_id
        AND count_day BETWEEN dt_inventario - 30 AND dt_inventario
WHERE qtd_dif <> 0 AND dt_inventario IS NOT NULL
    AND history.loja IS NOT NULL AND history.item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY count_day DESC) = 1
