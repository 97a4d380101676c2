SELECT
    almox,
    if(len(pieces) = 3 AND list_position(pieces, '') IS NULL, upper(pieces[1]), NULL) AS aisle,
    count(*) AS row_count,
    count(DISTINCT endereco) AS address_count,
    count(*) FILTER (qtd_dif <> 0) AS off_rows,
    count(*) FILTER (qtd_wms = 0 AND qtd_fisico > 0) AS found_in_empty,
    avg(acuracia) AS mean_accuracy
FROM (SELECT *, string_split(endereco, '-') AS pieces FROM counts)
GROUP BY almox, aisle
