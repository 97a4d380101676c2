WITH items AS (
    SELECT item_id, round(sum(abs(valor_dif)), 2)::DECIMAL(30, 2) AS gap
    FROM retained_history
    WHERE item_id IS NOT NULL
    GROUP BY item_id
    HAVING gap > 0
)
SELECT
    item_id,
    gap::DOUBLE AS value_gap,
    row_number() OVER costliest AS item_rank,
    sum(gap) OVER costliest / sum(gap) OVER () AS cumulative_share,
    CASE
        WHEN sum(gap) OVER costliest - gap < 0.8 * sum(gap) OVER () THEN 'A'
        WHEN sum(gap) OVER costliest - gap < 0.95 * sum(gap) OVER () THEN 'B'
        ELSE 'C'
    END AS value_class
FROM items
WINDOW costliest AS (ORDER BY gap DESC, item_id)
