SELECT line_no, qtd_wms, qtd_dif, dif_abs, acuracia FROM history
