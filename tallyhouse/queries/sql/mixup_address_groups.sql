WITH RECURSIVE links AS (
    SELECT DISTINCT almox, here.endereco, there.endereco AS peer
    FROM counts AS here JOIN counts AS there USING (almox, count_day, item_id)
    WHERE here.qtd_dif <> 0 AND here.qtd_dif = -there.qtd_dif AND here.endereco <> there.endereco
),
reach AS (
    FROM links
    UNION
    SELECT reach.almox, reach.endereco, links.peer
    FROM reach JOIN links ON links.almox = reach.almox AND links.endereco = reach.peer
)
SELECT almox, endereco, min(peer) AS group_address, count(*) AS group_size
FROM reach
GROUP BY almox, endereco
