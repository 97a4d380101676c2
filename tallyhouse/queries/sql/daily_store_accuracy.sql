SELECT
    dt_inventario,
    loja,
    count(*) AS row_count,
    count(*) FILTER (qtd_dif = 0) AS exact_rows,
    count(*) FILTER (qtd_dif <> 0) AS off_rows,
    avg(acuracia) AS mean_accuracy,
    coalesce(sum(dif_abs), 0) AS dif_abs,
    coalesce(sum(valor_dif) FILTER (valor_dif > 0), 0) AS surplus_value,
    coalesce(sum(-valor_dif) FILTER (valor_dif < 0), 0) AS shortage_value
FROM history
GROUP BY dt_inventario, loja
