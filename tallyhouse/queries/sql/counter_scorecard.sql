WITH signed AS (
    SELECT
        counts.*,
        lower(outcome.code) AS outcome,
        nullif(regexp_extract(counter.code, '\((\d+)\)$', 1), '') AS counter_code,
        trim(left(counter.code, -2 - length(counter_code)), E' \t\n\r' || chr(160)) AS name
    FROM counts
    LEFT JOIN readings AS counter ON counter.raw = colaborador
    LEFT JOIN readings AS outcome ON outcome.raw = situacao
)
SELECT
    counter_code,
    nullif(last(name ORDER BY data_contagem, file_id, row_idx), '') AS counter_name,
    count(*) AS row_count,
    count(DISTINCT count_day) AS active_days,
    count(*) FILTER (outcome = 'desconsiderado') AS discarded_rows,
    avg((qtd_dif <> 0)::INT) AS off_rate
FROM signed
GROUP BY counter_code
