WITH RECURSIVE described AS (
    SELECT DISTINCT item.code AS item_id, nullif(description.slug, '') AS wording
    FROM count_lines
    JOIN readings AS item ON item.raw = count_lines.item_id
    LEFT JOIN readings AS description ON description.raw = descricao
),
links AS (
    SELECT DISTINCT here.item_id, there.item_id AS peer
    FROM described AS here JOIN described AS there USING (wording)
),
reach AS (
    SELECT DISTINCT item_id, item_id AS peer FROM described
    UNION
    SELECT reach.item_id, links.peer FROM reach JOIN links ON links.item_id = reach.peer
)
SELECT item_id, min(peer) AS group_item, count(*) AS group_size FROM reach GROUP BY item_id
