SELECT
    loja,
    row_number() OVER (PARTITION BY loja ORDER BY value_gap DESC, item_id) AS item_rank,
    * EXCLUDE (loja)
FROM (
    SELECT
        loja, item_id, round(sum(abs(valor_dif)), 2) AS value_gap, count(*) AS row_count,
        max(dt_inventario) AS last_day
    FROM retained_history
    WHERE item_id IS NOT NULL AND valor_dif <> 0
    GROUP BY loja, item_id
)
QUALIFY item_rank <= 10
