SELECT
    almox,
    count_day,
    count(*) AS row_count,
    count(*) FILTER (qtd_dif <> 0) AS off_rows,
    avg(acuracia) AS mean_accuracy,
    coalesce(sum(abs(qtd_dif)), 0) AS dif_abs
FROM counts
GROUP BY almox, count_day
