SELECT
    file_id, row_idx, lines.data_contagem AS data_contagem_raw, count_time AS data_contagem,
    CASE
        WHEN raw IS NULL THEN 'blank'
        WHEN count_time IS NULL THEN 'invalid'
        WHEN code LIKE '%:%:%' THEN 'seconds'
        WHEN code LIKE '%:%' THEN 'minutes'
        WHEN code LIKE '%/__' THEN 'short_year'
        ELSE 'date'
    END AS time_form
FROM count_lines AS lines LEFT JOIN readings ON raw = lines.data_contagem
