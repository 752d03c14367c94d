-- uses: export_records
WITH days AS (
    SELECT unnest(generate_series(min(export_day), max(export_day), INTERVAL 1 DAY))::DATE AS export_day
    FROM export_records
), counted AS (
    SELECT source, export_day AS check_day, count(DISTINCT file_id) AS files,
        count(*) FILTER (line_no > 0) AS records
    FROM (SELECT unnest(['msc', 'spb']) AS source, export_day FROM days)
    LEFT JOIN export_records USING (source, export_day)
    GROUP BY ALL
)
SELECT *, files > 0 AS fresh,
    max(check_day) FILTER (files > 0) OVER (PARTITION BY source ORDER BY check_day) AS last_export_day,
    bool_and(files > 0) OVER (PARTITION BY check_day) AS load_allowed
FROM counted
