SELECT file_id, row_idx, column_name, raw AS cell_text
FROM column_cells
WHERE header = 'found' AND raw IS NOT NULL
