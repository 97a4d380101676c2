SELECT * REPLACE (
    strftime(dt_inventario, '%Y-%m-%d 00:00:00') AS dt_inventario,
    coalesce(id, '') AS id,
    coalesce(item_id, '') AS item_id,
    coalesce(descricao, '') AS descricao,
    coalesce(status, '') AS status,
    coalesce(motivo, '') AS motivo,
    coalesce(loja, '') AS loja,
    coalesce(strftime(ingestion_ts, '%Y-%m-%d %H:%M:%S'), '') AS ingestion_ts
)
FROM retained_history
