SELECT * EXCLUDE (acuracia), count(*) OVER slot_day AS versions
FROM counts
WINDOW slot_day AS (PARTITION BY count_day, almox, endereco, item_id, lote)
QUALIFY row_number() OVER (slot_day ORDER BY data_contagem DESC, file_id DESC, row_idx DESC) = 1
