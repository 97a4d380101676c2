WITH delivered AS (
    SELECT
        dt_inventario, id, loja, item_id, modified_at::DATE AS run_day,
        [erp[2], wms[2], dif[2]] AS quantities
    FROM dated_recon_rows
    WHERE modified_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dt_inventario, id, loja, item_id, run_day
        ORDER BY modified_at DESC, file_id DESC, row_idx DESC) = 1
),
-- Every key's state after every run of its day; its quantities are null while it is absent.
states AS (
    SELECT keys.*, runs.run_day, quantities
    FROM (SELECT DISTINCT dt_inventario, id, loja, item_id FROM delivered) AS keys
    JOIN (SELECT DISTINCT dt_inventario, run_day FROM delivered) AS runs USING (dt_inventario)
    LEFT JOIN delivered AS d
        ON d.dt_inventario = keys.dt_inventario AND d.run_day = runs.run_day
        AND [d.id, d.loja, d.item_id] IS NOT DISTINCT FROM [keys.id, keys.loja, keys.item_id]
),
changes AS (
    FROM states
    QUALIFY quantities IS DISTINCT FROM
        lag(quantities) OVER (PARTITION BY dt_inventario, id, loja, item_id ORDER BY run_day)
)
SELECT
    dt_inventario, id, loja, item_id,
    (count(quantities) OVER timeline)::INT AS version_no,
    run_day AS valid_from,
    lead(run_day) OVER timeline AS valid_to,
    CASE
        WHEN lead(quantities) OVER timeline IS NOT NULL THEN 'changed'
        WHEN valid_to IS NOT NULL THEN 'removed'
    END AS ended_by,
    quantities[1] AS qtd_erp, quantities[2] AS qtd_wms, quantities[3] AS qtd_dif
FROM changes
WINDOW timeline AS (PARTITION BY dt_inventario, id, loja, item_id ORDER BY run_day)
QUALIFY quantities IS NOT NULL
