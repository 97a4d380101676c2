-- Compares all documents that share a shingle, so it suits small tables with distinct ids.
WITH RECURSIVE
texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT
            doc_id,
            string_agg(word, ' ') OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
            ) AS shingle
        FROM (
            SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) place
            FROM texts
        )
        QUALIFY place <= greatest(n - 4, 1)
    )
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT ours, theirs
    FROM (
        SELECT a.doc_id AS ours, b.doc_id AS theirs, count(*) AS common
        FROM shingles AS a JOIN shingles AS b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = ours
    JOIN sizes AS b ON b.doc_id = theirs
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, theirs FROM reached JOIN links ON other = ours
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size, doc_id = component_id AS kept
FROM (
    SELECT doc_id, n_shingles, min(other) AS component_id
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY ALL
)
