SELECT
    CASE
        WHEN grouping(loja) = 0 THEN if(grouping(month_start) = 0, 'store_month', 'store')
        ELSE if(grouping(month_start) = 0, 'month', 'all')
    END AS total_level,
    loja,
    month_start,
    count(*) AS row_count,
    count(DISTINCT item_id) AS item_count,
    avg(acuracia) AS mean_accuracy,
    avg((qtd_dif = 0)::INT) AS hit_rate
FROM (SELECT *, date_trunc('month', dt_inventario)::DATE AS month_start FROM retained_history)
GROUP BY CUBE (loja, month_start)
HAVING count(*) > 0
