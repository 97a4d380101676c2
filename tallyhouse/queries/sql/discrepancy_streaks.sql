WITH observed AS (
    SELECT loja, item_id, dt_inventario, bool_or(qtd_dif <> 0) AS is_off
    FROM history
    WHERE COLUMNS(['dt_inventario', 'loja', 'item_id', 'qtd_dif']) IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT
        *,
        max(dt_inventario) OVER (PARTITION BY loja, item_id) AS last_observed,
        row_number() OVER (PARTITION BY loja, item_id ORDER BY dt_inventario)
            - row_number() OVER (PARTITION BY loja, item_id, is_off ORDER BY dt_inventario) AS run
    FROM observed
)
SELECT
    loja, item_id, min(dt_inventario) AS first_day, max(dt_inventario) AS last_day,
    count(*) AS off_days, bool_or(dt_inventario = last_observed) AS still_open
FROM runs
WHERE is_off
GROUP BY loja, item_id, run
HAVING off_days >= 3
