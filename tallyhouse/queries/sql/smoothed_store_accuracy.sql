WITH daily AS (
    SELECT loja, dt_inventario, avg(acuracia) AS mean_accuracy
    FROM history
    WHERE loja IS NOT NULL AND dt_inventario IS NOT NULL AND acuracia IS NOT NULL
    GROUP BY ALL
),
levels AS (
    SELECT
        *,
        list_reduce(
            list(mean_accuracy) OVER (PARTITION BY loja ORDER BY dt_inventario),
            lambda so_far, today: 0.2 * today + 0.8 * so_far) AS smoothed
    FROM daily
)
SELECT
    *,
    (mean_accuracy < lag(smoothed) OVER (PARTITION BY loja ORDER BY dt_inventario) - 0.05) IS TRUE
        AS sharp_drop
FROM levels
