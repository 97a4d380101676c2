WITH sheets AS (
    SELECT
        file_id, names, array_to_string(names, ',') AS layout,
        count(*) OVER (PARTITION BY names) AS layout_files
    FROM layouts JOIN live_files USING (file_id)
    WHERE header = 'found' AND folder = 'counts'
)
SELECT
    file_id, layout, layout_files,
    names = expected AS conforms,
    list_filter(expected, lambda c: c NOT IN names) AS missing_columns,
    list_filter(names, lambda c: c NOT IN expected) AS extra_columns
FROM (SELECT *, first(names) OVER (ORDER BY layout_files DESC, layout) AS expected FROM sheets)
