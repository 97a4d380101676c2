WITH paused AS (
    SELECT
        almox, code, data_contagem, qtd_dif,
        data_contagem - lag(data_contagem) OVER (PARTITION BY almox, code ORDER BY data_contagem)
            > INTERVAL 30 MINUTE AS after_break
    FROM counts JOIN readings ON raw = colaborador
)
SELECT
    almox,
    code AS colaborador,
    min(data_contagem) AS session_start,
    max(data_contagem) AS session_end,
    count(*) AS row_count,
    count(*) FILTER (qtd_dif <> 0) AS off_rows
FROM (
    SELECT
        *,
        count(*) FILTER (after_break) OVER (PARTITION BY almox, code ORDER BY data_contagem)
            AS breaks
    FROM paused
)
GROUP BY almox, code, breaks
