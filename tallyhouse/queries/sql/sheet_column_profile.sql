SELECT
    file_id,
    column_name,
    sum(uses)::BIGINT AS filled_cells,
    count(code) AS distinct_values,
    coalesce(list(code ORDER BY first_row) FILTER (code IS NOT NULL), [])[:20] AS first_values
FROM (
    SELECT file_id, column_name, code, count(code) AS uses, min(row_idx) AS first_row
    FROM column_cells JOIN live_files USING (file_id)
    WHERE header = 'fixed' AND folder = 'recon'
    GROUP BY ALL
)
GROUP BY file_id, column_name
