WITH guesses AS (
    SELECT
        column_name,
        CASE count(code)
            WHEN 0 THEN 'empty'
            WHEN count(*) FILTER (code SIMILAR TO '[+-]?\d+') THEN 'integer'
            WHEN count(plain_number) THEN 'decimal'
            WHEN count(count_time) THEN 'time'
            ELSE 'text'
        END AS guessed_type,
        bool_or(regexp_matches(code, '^0\d')) AS zero_led
    FROM column_cells
    WHERE header = 'found'
    GROUP BY file_id, column_name
)
SELECT
    column_name,
    guessed_type,
    count(*) AS files,
    count(*) FILTER (zero_led AND guessed_type IN ('integer', 'decimal')) AS zero_loss_files,
    count(nullif(guessed_type, 'empty')) OVER (PARTITION BY column_name) > 1 AS drifts
FROM guesses
GROUP BY column_name, guessed_type
