-- uses: export_records
WITH contents AS (
    SELECT source, export_day, count(cells) AS records,
        list_sort(list(list_sort([[header[i], cells[i]] FOR i IN range(1, len(header) + 1)]))
            FILTER (cells IS NOT NULL)) AS content
    FROM export_records WHERE header IS NOT NULL GROUP BY source, export_day
)
SELECT source, export_day, records,
    lag(export_day) OVER in_order AS previous_day, lag(records) OVER in_order AS previous_records,
    CASE WHEN lag(export_day) OVER in_order IS NULL THEN 'first'
         WHEN 2 * records < lag(records) OVER in_order THEN 'shrunk'
         WHEN content = lag(content) OVER in_order THEN 'replayed'
         ELSE 'plausible' END AS verdict
FROM contents WINDOW in_order AS (PARTITION BY source ORDER BY export_day)
