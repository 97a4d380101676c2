SELECT
    *,
    count(*) OVER same_key AS versions,
    count(DISTINCT (qtd_erp, qtd_wms, qtd_dif)) OVER same_key > 1 AS conflicting
FROM saved_rows
WINDOW same_key AS (PARTITION BY dt_inventario, id, loja, item_id)
QUALIFY row_number() OVER (same_key ORDER BY ingestion_ts DESC NULLS FIRST, line_no DESC) = 1
