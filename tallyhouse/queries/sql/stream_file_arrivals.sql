SELECT
    folder,
    modified_at::DATE AS upload_day,
    count(*) AS file_count,
    count(*) FILTER (trashed) AS trashed_files,
    count(*) FILTER (NOT trashed AND delay IS NULL) AS undated_files,
    count(*) FILTER (NOT trashed AND delay > 1) AS late_files,
    max(delay) FILTER (NOT trashed) AS max_delay_days
FROM (SELECT *, modified_at::DATE - coalesce(iso_day, short_day) AS delay FROM listed_files)
GROUP BY folder, upload_day
