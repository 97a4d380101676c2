WITH released AS (
    SELECT run_time, counts.*
    FROM counts
    JOIN live_files USING (file_id)
    JOIN (VALUES (TIMESTAMP '2025-12-01 06:00:00'), (TIMESTAMP '2026-01-01 06:00:00')) AS r(run_time)
        ON modified_at <= run_time
    WHERE folder = 'counts' AND kind = 'gsheet'
    QUALIFY count_day >= max(count_day) OVER (PARTITION BY run_time) - INTERVAL 12 MONTH
)
SELECT
    run_time, target, almox, count_day,
    count(*) AS row_count,
    count(DISTINCT file_id) AS file_count,
    coalesce(sum(abs(qtd_dif)), 0) AS dif_abs,
    if(target = 'published', strftime(run_time, '%Y-%m-%d %H:%M:%S'), NULL) AS last_update
FROM released, (VALUES ('export'), ('published')) AS t(target)
GROUP BY run_time, target, almox, count_day
