SELECT
    * REPLACE (strftime(data_contagem, '%Y-%m-%d %H:%M:%S') AS data_contagem),
    '2026-01-01 06:00:00' AS last_update
FROM recent_counts
