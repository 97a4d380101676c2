WITH used AS (
    FROM counts
    WHERE almox IS NOT NULL AND item_id IS NOT NULL AND qtd_dif IS NOT NULL
        AND lower(trim(situacao, E' \t\n\r' || chr(160))) IS DISTINCT FROM 'desconsiderado'
    QUALIFY row_number() OVER (
        PARTITION BY count_day, almox, endereco, item_id, lote
        ORDER BY data_contagem DESC, file_id DESC, row_idx DESC) = 1
),
entries AS (
    SELECT
        almox, count_day, item_id, count(*) AS off_slots,
        sum(greatest(qtd_dif, 0)) AS gain_qty, sum(greatest(-qtd_dif, 0)) AS loss_qty
    FROM used
    WHERE qtd_dif <> 0
    GROUP BY ALL
),
prices AS (
    SELECT item_id, dt_inventario AS price_day, sum(abs(valor_dif)) / sum(abs(qtd_dif)) AS unit_value
    FROM saved_rows
    WHERE sign(qtd_dif) * sign(valor_dif) = 1 AND dt_inventario IS NOT NULL
    GROUP BY ALL
)
SELECT
    entries.*, price_day, unit_value,
    gain_qty * unit_value AS gain_value, loss_qty * unit_value AS loss_value
FROM entries ASOF LEFT JOIN prices ON entries.item_id = prices.item_id AND count_day >= price_day
