FROM (SELECT DISTINCT file_id FROM sheet_rows) LEFT JOIN found_headers USING (file_id)
