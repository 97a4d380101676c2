-- The terms that the statements in this folder share, in DuckDB's dialect.
WITH
cell_texts AS (
    SELECT unnest(list_value(*COLUMNS(* EXCLUDE (file_id, row_idx)))) AS raw FROM count_lines
    UNION SELECT unnest(list_value(*COLUMNS(* EXCLUDE (file_id, row_idx)))) FROM recon_lines
    UNION SELECT unnest(cells) FROM sheet_rows
    UNION SELECT unnest([id, item_id, descricao, status, motivo, loja]) FROM base_history
),
-- Every way of reading every text that isn't blank. DuckDB has no NFKD, so "folded" covers
-- accents, ordinal signs and no-break spaces only.
readings AS MATERIALIZED (
    SELECT
        raw,
        code,
        list_transform(
            [code, replace(code, ',', '.'),
             if(contains(code, ','), replace(replace(code, '.', ''), ',', '.'), code)],
            lambda digits: if(
                regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(digits AS DOUBLE)),
                try_cast(digits AS DOUBLE), NULL)) AS numbers,
        numbers[1] AS plain_number,
        numbers[2] AS comma_number,
        numbers[3] AS local_number,
        CASE
            WHEN regexp_full_match(code, '\d\d?/\d\d?/\d\d')
                THEN try_strptime(code[:-3] || '20' || code[-2:], '%d/%m/%Y')
            WHEN regexp_full_match(
                code, '\d\d?/\d\d?/(19|20|21)\d\d( ([01]?\d|2[0-3])(:[0-5]\d){1,2})?')
                THEN try_strptime(code, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
        END AS count_time,
        regexp_replace(
            strip_accents(translate(lower(code), 'ºª' || chr(160), 'oa ')), '[^\x00-\x7f]', '', 'g'
        ) AS folded,
        trim(regexp_replace(folded, '[^a-z0-9]+', '_', 'g'), '_') AS slug
    FROM (SELECT raw, trim(raw, E' \t\n\r' || chr(160)) AS code FROM cell_texts)
    WHERE code NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'None', 'nan', 'NaN')
),
listed_files AS (
    SELECT
        *,
        coalesce(file_name, '') AS name,
        CASE
            WHEN lower(mime_type) = 'application/vnd.google-apps.spreadsheet' THEN 'gsheet'
            WHEN lower(name) LIKE '%.xlsx' THEN 'xlsx'
            ELSE 'unknown'
        END AS kind,
        coalesce(mime_type, '') = 'application/vnd.ms-excel' OR lower(name) LIKE '%.xls'
            AS is_legacy,
        coalesce(mime_type, '')
            = 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet' AS xlsx_typed,
        regexp_extract(name, '\d{6}') AS digits,
        try_strptime(digits[:2] || '/' || digits[3:4] || '/20' || digits[5:], '%d/%m/%Y')::DATE
            AS short_day,
        regexp_extract(name, '\d{4}-\d\d-\d\d') AS iso_text,
        if(iso_text BETWEEN '1900' AND '2200', try_cast(iso_text AS DATE), NULL) AS iso_day,
        upper(nullif(regexp_extract(name, '(?i:loja)-([A-Za-z0-9_-]+)', 1), '')) AS loja,
        upper(nullif(regexp_extract(name, 'loja-([A-Za-z0-9_-]+)', 1), '')) AS strict_loja
    FROM folder_files
),
live_files AS (FROM listed_files WHERE NOT trashed),

filled_grid_cells AS (
    SELECT cells.*, readings.* EXCLUDE (raw)
    FROM (
        SELECT file_id, row_idx, generate_subscripts(cells, 1) - 1 AS col_idx, unnest(cells) AS raw
        FROM sheet_rows
    ) AS cells
    JOIN readings USING (raw)
),
found_headers AS (
    SELECT
        file_id,
        row_idx AS header_row,
        min(col_idx) FILTER (word = 'item') AS item_col,
        min(col_idx) FILTER (word = 'descricao') AS descricao_col
    FROM (
        SELECT *, translate(lower(code), 'çãáàâéêíóôú', 'caaaaeeioou') AS word
        FROM filled_grid_cells
        WHERE row_idx < 30
    )
    GROUP BY file_id, row_idx
    HAVING item_col IS NOT NULL AND descricao_col IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row_idx) = 1
),
headers AS (
    SELECT 'found' AS header, file_id, header_row FROM found_headers
    UNION ALL SELECT 'fixed', file_id, row_idx FROM sheet_rows WHERE row_idx = 1
),
named_headings AS (
    SELECT
        header, file_id, header_row, col_idx, raw AS heading,
        if(slug = 'item', 'item_id', slug) AS column_name,
        col_idx = min(col_idx) OVER (PARTITION BY header, file_id, column_name) AS is_leftmost
    FROM headers JOIN filled_grid_cells USING (file_id)
    WHERE row_idx = header_row AND slug <> '' AND slug NOT LIKE 'unnamed%'
),
layouts AS (
    SELECT header, file_id, list(column_name ORDER BY column_name) AS names
    FROM named_headings
    WHERE is_leftmost
    GROUP BY ALL
),
-- A named column's values; one row of nulls if it has none.
column_cells AS (
    SELECT named.*, cells.* EXCLUDE (file_id, col_idx)
    FROM named_headings AS named
    LEFT JOIN filled_grid_cells AS cells
        ON cells.file_id = named.file_id AND cells.col_idx = named.col_idx AND row_idx > header_row
    WHERE is_leftmost
),
data_rows AS (
    SELECT header, file_id, row_idx, cell
    FROM (
        SELECT DISTINCT header, file_id, row_idx
        FROM headers JOIN filled_grid_cells USING (file_id)
        WHERE row_idx > header_row
    )
    LEFT JOIN (
        SELECT header, file_id, row_idx, map_from_entries(list((column_name, raw))) AS cell
        FROM column_cells
        GROUP BY ALL
    ) USING (header, file_id, row_idx)
),

count_records AS (
    SELECT 'gsheet' AS kind, *, NULL::TEXT AS qtd_erp, NULL::TEXT AS valor_dif FROM count_lines
    UNION ALL
    SELECT
        'xlsx', file_id, row_idx, cell['almox'], cell['endereco'], cell['item_id'],
        cell['descricao'], cell['qtd_wms'], cell['qtd_fisico'], cell['qtd_dif'], cell['lote'],
        cell['situacao'], cell['colaborador'], cell['data_contagem'], cell['qtd_erp'],
        cell['valor_dif']
    FROM data_rows
    WHERE header = 'found'
),
typed_count_records AS NOT MATERIALIZED (
    SELECT
        kind, file_id, row_idx,
        (SELECT code FROM readings WHERE raw = r.almox) AS almox,
        (SELECT code FROM readings WHERE raw = r.endereco) AS endereco,
        (SELECT code FROM readings WHERE raw = r.item_id) AS item_id,
        (SELECT raw FROM readings WHERE raw = r.descricao) AS descricao,
        (SELECT local_number FROM readings WHERE raw = r.qtd_wms) AS qtd_wms,
        (SELECT local_number FROM readings WHERE raw = r.qtd_fisico) AS qtd_fisico,
        (SELECT local_number FROM readings WHERE raw = r.qtd_dif) AS qtd_dif,
        (SELECT code FROM readings WHERE raw = r.lote) AS lote,
        (SELECT raw FROM readings WHERE raw = r.situacao) AS situacao,
        (SELECT raw FROM readings WHERE raw = r.colaborador) AS colaborador,
        (SELECT count_time FROM readings WHERE raw = r.data_contagem) AS data_contagem,
        (SELECT local_number FROM readings WHERE raw = r.qtd_erp) AS qtd_erp,
        (SELECT local_number FROM readings WHERE raw = r.valor_dif) AS valor_dif,
        r.data_contagem AS data_contagem_raw
    FROM count_records AS r
),
typed_count_lines AS (
    SELECT * EXCLUDE (kind, qtd_erp, valor_dif) FROM typed_count_records WHERE kind = 'gsheet'
),
filled_count_lines AS (
    FROM count_lines
    SEMI JOIN (
        FROM (UNPIVOT count_lines ON COLUMNS(* EXCLUDE (file_id, row_idx)))
        WHERE value IN (SELECT raw FROM readings)
    ) USING (file_id, row_idx)
),
counts AS (
    SELECT
        * EXCLUDE (data_contagem_raw),
        data_contagem::DATE AS count_day,
        if(qtd_wms <> 0 AND qtd_dif IS NOT NULL,
           least(greatest(1 - abs(qtd_dif) / qtd_wms, 0), 1), NULL) AS acuracia
    FROM typed_count_lines
    WHERE data_contagem IS NOT NULL
),
recent_counts AS (
    SELECT * EXCLUDE (count_day, acuracia)
    FROM counts
    QUALIFY count_day >= max(count_day) OVER () - INTERVAL 12 MONTH
),
count_folder_rows AS (
    SELECT
        * EXCLUDE (kind),
        data_contagem >= (max(data_contagem) OVER ())::DATE - INTERVAL 12 MONTH AS in_window
    FROM typed_count_records
    SEMI JOIN (FROM live_files WHERE folder = 'counts') USING (file_id, kind)
),

filled_recon_lines AS (
    SELECT DISTINCT *
    FROM recon_lines
    SEMI JOIN (
        FROM (UNPIVOT recon_lines ON COLUMNS(* EXCLUDE (file_id, row_idx)))
        WHERE value IN (SELECT raw FROM readings)
    ) USING (file_id, row_idx)
),
recon_records AS (
    SELECT 'lines' AS source, * FROM filled_recon_lines
    UNION ALL
    SELECT
        'grid', file_id, row_idx, cell['id'], cell['item_id'], cell['descricao'], cell['status'],
        cell['qtd_erp'], cell['qtd_wms'], cell['qtd_dif'], cell['valor_dif'], cell['motivo']
    FROM data_rows
    WHERE header = 'fixed'
),
-- erp, wms, dif and valor hold a cell's plain, comma and local reading, in that order.
typed_recon_records AS NOT MATERIALIZED (
    SELECT
        *,
        coalesce(erp[2], wms[2] - dif[2], 0) AS qtd_erp,
        coalesce(wms[2], qtd_erp + dif[2], 0) AS qtd_wms,
        coalesce(dif[2], qtd_wms - qtd_erp) AS qtd_dif
    FROM (
        SELECT
            source, file_id, row_idx,
            (SELECT code FROM readings WHERE raw = r.id) AS id,
            (SELECT code FROM readings WHERE raw = r.item_id) AS item_id,
            (SELECT raw FROM readings WHERE raw = r.descricao) AS descricao,
            (SELECT raw FROM readings WHERE raw = r.status) AS status,
            (SELECT numbers FROM readings WHERE raw = r.qtd_erp) AS erp,
            (SELECT numbers FROM readings WHERE raw = r.qtd_wms) AS wms,
            (SELECT numbers FROM readings WHERE raw = r.qtd_dif) AS dif,
            (SELECT numbers FROM readings WHERE raw = r.valor_dif) AS valor,
            (SELECT raw FROM readings WHERE raw = r.motivo) AS motivo
        FROM recon_records AS r
    )
),
dated_recon_rows AS (
    SELECT typed_recon_records.*, iso_day AS dt_inventario, loja, modified_at
    FROM typed_recon_records JOIN live_files USING (file_id)
    WHERE source = 'lines' AND iso_day IS NOT NULL
),
daily_files AS (
    SELECT
        live_files.*,
        coalesce(names, []) AS names,
        list_has_all(names, ['item_id', 'qtd_erp', 'qtd_wms', 'qtd_dif']) IS TRUE AS accepted
    FROM live_files LEFT JOIN (FROM layouts WHERE header = 'fixed') USING (file_id)
    WHERE folder = 'recon' AND xlsx_typed
),
daily_rows AS (
    SELECT
        modified_at, file_id, row_idx, coalesce(short_day, DATE '2026-01-01') AS dt_inventario,
        id, item_id, descricao, status, qtd_erp, qtd_wms, qtd_dif, valor[2] AS valor_dif, motivo,
        loja, TIMESTAMP '2026-01-01 06:00:00' AS ingestion_ts
    FROM typed_recon_records JOIN daily_files USING (file_id)
    WHERE source = 'grid' AND accepted
),

saved_rows AS (
    SELECT * REPLACE (
        if(isfinite(qtd_erp), qtd_erp, NULL) AS qtd_erp,
        if(isfinite(qtd_wms), qtd_wms, NULL) AS qtd_wms,
        if(isfinite(qtd_dif), qtd_dif, NULL) AS qtd_dif,
        if(isfinite(valor_dif), valor_dif, NULL) AS valor_dif
    )
    FROM base_history
),
history AS (
    SELECT
        *,
        abs(qtd_dif) AS dif_abs,
        if(qtd_wms <> 0 AND qtd_dif IS NOT NULL, least(greatest(1 - dif_abs / qtd_wms, 0), 1), NULL)
            AS acuracia
    FROM saved_rows
),
retained_history AS (FROM history WHERE dt_inventario >= DATE '2025-01-01')
