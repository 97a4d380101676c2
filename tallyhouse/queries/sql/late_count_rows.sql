SELECT
    file_id,
    short_day AS file_day,
    count(*) FILTER (count_day = short_day) AS same_day_rows,
    count(*) FILTER (count_day < short_day) AS earlier_rows,
    count(*) FILTER (count_day > short_day) AS later_rows,
    max(short_day - count_day) AS max_lag_days,
    count(DISTINCT count_day) AS distinct_days,
    modified_at::DATE - short_day AS upload_delay_days
FROM counts JOIN live_files USING (file_id)
WHERE short_day IS NOT NULL
GROUP BY ALL
