WITH fill AS (
    SELECT file_id, column_name, count(raw) AS filled_cells
    FROM column_cells
    WHERE header = 'found'
    GROUP BY ALL
),
heights AS (
    SELECT file_id, count(*) FILTER (row_idx > header_row) AS body_rows, count(header) AS n
    FROM sheet_rows
    JOIN found_headers USING (file_id)
    LEFT JOIN (FROM data_rows WHERE header = 'found') USING (file_id, row_idx)
    GROUP BY file_id
)
SELECT
    file_id, body_rows, body_rows - n AS blank_rows, n AS data_rows,
    count(*) AS named_columns,
    count(*) FILTER (filled_cells > 0) AS kept_columns,
    coalesce(list(column_name ORDER BY column_name) FILTER (filled_cells = 0), []) AS empty_columns
FROM heights JOIN fill USING (file_id)
GROUP BY file_id, body_rows, n
