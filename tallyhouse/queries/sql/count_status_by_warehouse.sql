SELECT
    almox,
    date_trunc('month', count_day)::DATE AS month_start,
    count(*) AS row_count,
    count(*) FILTER (outcome = 'correto') AS correto,
    count(*) FILTER (outcome = 'considerado') AS considerado,
    count(*) FILTER (outcome = 'desconsiderado') AS desconsiderado,
    row_count - correto - considerado - desconsiderado AS other_status,
    coalesce(sum(qtd_dif) FILTER (qtd_dif > 0 AND outcome <> 'desconsiderado'), 0) AS surplus_qty,
    coalesce(sum(-qtd_dif) FILTER (qtd_dif < 0 AND outcome <> 'desconsiderado'), 0) AS shortage_qty
FROM (
    SELECT *, coalesce(lower(code), '') AS outcome FROM counts LEFT JOIN readings ON raw = situacao
)
GROUP BY almox, month_start
