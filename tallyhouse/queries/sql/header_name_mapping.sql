SELECT
    file_id, col_idx, every_cell.heading, column_name,
    CASE is_leftmost WHEN true THEN 'kept' WHEN false THEN 'duplicate' ELSE 'unnamed' END AS outcome
FROM (
    SELECT file_id, generate_subscripts(cells, 1) - 1 AS col_idx, unnest(cells) AS heading
    FROM sheet_rows JOIN found_headers USING (file_id)
    WHERE row_idx = header_row
) AS every_cell
LEFT JOIN (FROM named_headings WHERE header = 'found') USING (file_id, col_idx)
