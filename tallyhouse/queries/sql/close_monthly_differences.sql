WITH item_days AS (
    SELECT
        loja, item_id, dt_inventario AS day,
        bool_or(qtd_dif <> 0) AS is_open,
        coalesce(sum(abs(valor_dif)), 0) AS value,
        lag(bool_or(qtd_dif <> 0), 1, false) OVER (PARTITION BY loja, item_id ORDER BY dt_inventario)
            AS was_open
    FROM (
        FROM saved_rows
        QUALIFY row_number() OVER (
            PARTITION BY dt_inventario, id, loja, item_id
            ORDER BY ingestion_ts DESC NULLS FIRST, line_no DESC) = 1
    )
    WHERE dt_inventario IS NOT NULL AND loja IS NOT NULL AND item_id IS NOT NULL
        AND qtd_dif IS NOT NULL
    GROUP BY loja, item_id, dt_inventario
),
item_months AS (
    SELECT
        loja, month_start, item_id,
        arg_max(is_open, day) FILTER (day < month_start) AS at_start,
        arg_max(is_open, day) FILTER (day <= last_day(month_start)) AS at_end,
        arg_max(value, day) FILTER (day <= last_day(month_start)) AS value,
        count(*) FILTER (date_trunc('month', day) = month_start AND is_open > was_open) AS opened,
        count(*) FILTER (date_trunc('month', day) = month_start AND is_open < was_open) AS cleared
    FROM item_days, (SELECT make_date(2025, range, 1) AS month_start FROM range(1, 13))
    GROUP BY ALL
)
SELECT
    loja, month_start,
    count(*) FILTER (at_start) AS opening_items,
    sum(opened)::BIGINT AS opened,
    sum(cleared)::BIGINT AS cleared,
    count(*) FILTER (at_end) AS closing_items,
    coalesce(sum(value) FILTER (at_end), 0) AS closing_value
FROM item_months
GROUP BY ALL
