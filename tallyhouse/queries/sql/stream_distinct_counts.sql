SELECT DISTINCT
    almox, endereco, item_id, lote, code AS colaborador, data_contagem, qtd_wms, qtd_fisico, qtd_dif
FROM counts LEFT JOIN readings ON raw = counts.colaborador
