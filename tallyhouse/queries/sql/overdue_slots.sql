SELECT
    almox, endereco, item_id, lote,
    counted[-1] AS last_day,
    max(last_day) OVER () - last_day AS days_since,
    len(counted) AS counted_days,
    list_max(list_transform(range(1, len(counted)), lambda i: counted[i + 1] - counted[i]))
        AS longest_gap
FROM (
    SELECT almox, endereco, item_id, lote, list(DISTINCT count_day ORDER BY count_day) AS counted
    FROM counts
    WHERE COLUMNS(['almox', 'endereco', 'item_id']) IS NOT NULL
    GROUP BY ALL
)
QUALIFY days_since > 90
