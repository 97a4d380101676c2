SELECT line_no, loja, dt_inventario, item_id, value_gap, q[2] + 3 * (q[2] - q[1]) AS fence
FROM (
    SELECT
        *,
        abs(valor_dif) AS value_gap,
        quantile_cont(value_gap, [0.25, 0.75]) OVER (PARTITION BY loja) AS q
    FROM history
    WHERE valor_dif <> 0
    QUALIFY count(*) OVER (PARTITION BY loja) >= 20
)
WHERE value_gap > fence + 0.001
