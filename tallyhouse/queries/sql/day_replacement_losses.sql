WITH delivered AS (SELECT DISTINCT dt_inventario, loja FROM dated_recon_rows)
SELECT
    dt_inventario,
    loja,
    count(*) AS lost_rows,
    coalesce(sum(abs(valor_dif)), 0) AS lost_value,
    any_value(stores) AS delivering_stores
FROM history
JOIN (SELECT dt_inventario, count(*) AS stores FROM delivered GROUP BY ALL) USING (dt_inventario)
WHERE NOT EXISTS (
    FROM delivered
    WHERE delivered.dt_inventario = history.dt_inventario
        AND delivered.loja IS NOT DISTINCT FROM history.loja)
GROUP BY dt_inventario, loja
