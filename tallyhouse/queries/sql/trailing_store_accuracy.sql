SELECT DISTINCT ON (loja, dt_inventario)
    loja,
    dt_inventario,
    count(acuracia) OVER recent AS recent_rows,
    avg(acuracia) OVER recent AS recent_accuracy,
    count(acuracia) OVER earlier AS prior_rows,
    avg(acuracia) OVER earlier AS prior_accuracy
FROM history
WHERE dt_inventario IS NOT NULL
WINDOW
    recent AS (PARTITION BY loja ORDER BY dt_inventario RANGE INTERVAL 29 DAY PRECEDING),
    earlier AS (
        PARTITION BY loja ORDER BY dt_inventario
        RANGE BETWEEN INTERVAL 59 DAY PRECEDING AND INTERVAL 30 DAY PRECEDING)
