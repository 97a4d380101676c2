SELECT row_number() OVER (ORDER BY ingestion_ts NULLS LAST, line_no) AS row_no, *
FROM (
    FROM retained_history
    QUALIFY row_number() OVER (
        PARTITION BY dt_inventario, id, loja, item_id
        ORDER BY ingestion_ts DESC NULLS FIRST, line_no DESC) = 1
)
QUALIFY row_no <= 100
