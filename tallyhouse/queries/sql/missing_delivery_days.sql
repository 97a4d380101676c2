WITH delivered AS (
    SELECT DISTINCT loja, dt_inventario
    FROM history
    WHERE loja IS NOT NULL AND dt_inventario IS NOT NULL
),
expected AS (
    SELECT loja, last_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE
        AS dt_inventario
    FROM (
        SELECT loja, min(dt_inventario) AS first_day, max(max(dt_inventario)) OVER () AS last_day
        FROM delivered
        GROUP BY loja
    )
),
missing AS (
    SELECT
        *,
        dt_inventario - (row_number() OVER (PARTITION BY loja ORDER BY dt_inventario))::INT AS run
    FROM expected ANTI JOIN delivered USING (loja, dt_inventario)
)
SELECT
    loja,
    min(dt_inventario) AS gap_start,
    max(dt_inventario) AS gap_end,
    count(*) AS missing_days,
    bool_or(dt_inventario = last_day) AS still_open
FROM missing
GROUP BY loja, run
HAVING missing_days > 1 OR dayname(gap_start) <> 'Sunday'
