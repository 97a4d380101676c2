SELECT
    file_id,
    count(*) - count(code) AS blank_cells,
    count(plain_number) AS plain_cells,
    count(comma_number) FILTER (plain_number IS NULL) AS comma_cells,
    count(local_number) FILTER (comma_number IS NULL) AS local_cells,
    count(code) - count(local_number) AS unreadable_cells,
    count(local_number) FILTER (comma_number IS NULL AND regexp_matches(code, ',.*\.'))
        AS suspect_cells,
    CASE WHEN local_cells > 0 THEN 'local' WHEN comma_cells > 0 THEN 'comma' ELSE 'plain' END
        AS rule_needed
FROM (
    SELECT file_id, unnest([qtd_erp, qtd_wms, qtd_dif, valor_dif]) AS raw
    FROM (SELECT DISTINCT * FROM recon_lines)
)
LEFT JOIN readings USING (raw)
GROUP BY file_id
