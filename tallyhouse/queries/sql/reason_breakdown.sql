SELECT *, off_rows / sum(off_rows) OVER (PARTITION BY month_start) AS month_share
FROM (
    SELECT
        date_trunc('month', dt_inventario)::DATE AS month_start,
        nullif(slug, '') AS reason,
        count(*) AS off_rows,
        count(DISTINCT loja) AS store_count,
        coalesce(sum(abs(valor_dif)), 0) AS value_gap
    FROM history LEFT JOIN readings ON raw = motivo
    WHERE dt_inventario IS NOT NULL AND qtd_dif <> 0
    GROUP BY month_start, reason
)
