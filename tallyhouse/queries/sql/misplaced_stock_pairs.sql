SELECT DISTINCT
    almox, count_day, item_id, shortage.endereco AS short_address, surplus.endereco AS over_address,
    surplus.qtd_dif AS quantity
FROM counts AS shortage JOIN counts AS surplus USING (almox, count_day, item_id)
WHERE surplus.qtd_dif > 0 AND shortage.qtd_dif = -surplus.qtd_dif
    AND shortage.endereco <> surplus.endereco
