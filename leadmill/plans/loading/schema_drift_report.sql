-- uses: export_types
WITH steps AS (
    SELECT source, export_day, lag(export_day) OVER (PARTITION BY source ORDER BY export_day) AS earlier
    FROM (SELECT DISTINCT source, export_day FROM export_types)
    QUALIFY earlier IS NOT NULL
), old_columns AS (
    SELECT s.source, s.export_day, column_name, column_type AS old_type
    FROM steps s JOIN export_types t ON t.source = s.source AND t.export_day = s.earlier
), new_columns AS (
    SELECT source, export_day, column_name, column_type AS new_type
    FROM steps JOIN export_types USING (source, export_day)
)
SELECT source, export_day, column_name,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
    old_type, new_type
FROM old_columns FULL JOIN new_columns USING (source, export_day, column_name)
WHERE old_type IS DISTINCT FROM new_type
