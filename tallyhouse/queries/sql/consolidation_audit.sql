SELECT
    count(DISTINCT file_id) AS arquivos_lidos,
    count(*) AS linhas_iniciais,
    count(*) AS apos_normalizacao,
    count(*) FILTER (data_contagem IS NULL) AS removidas_data_invalida,
    count(*) FILTER (NOT in_window) AS removidas_fora_janela,
    count(*) FILTER (in_window) AS linhas_finais,
    min(data_contagem) FILTER (in_window) AS data_min,
    max(data_contagem) FILTER (in_window) AS data_max
FROM count_folder_rows
