SELECT * REPLACE (
    (SELECT raw FROM readings WHERE raw = id) AS id,
    (SELECT raw FROM readings WHERE raw = item_id) AS item_id,
    (SELECT raw FROM readings WHERE raw = descricao) AS descricao,
    (SELECT raw FROM readings WHERE raw = status) AS status,
    (SELECT raw FROM readings WHERE raw = motivo) AS motivo,
    (SELECT raw FROM readings WHERE raw = loja) AS loja
)
FROM saved_rows
