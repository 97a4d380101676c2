WITH described AS (
    SELECT *, count(code) OVER (PARTITION BY item_id, code) AS uses
    FROM counts LEFT JOIN readings ON raw = descricao
    WHERE item_id IS NOT NULL
)
SELECT
    item_id,
    first(code ORDER BY uses DESC, code) AS descricao,
    count(DISTINCT code) AS spellings,
    count(DISTINCT slug) AS wordings,
    count(DISTINCT almox) AS warehouse_count,
    count(*) AS row_count,
    min(data_contagem) AS first_count,
    max(data_contagem) AS last_count
FROM described
GROUP BY item_id
