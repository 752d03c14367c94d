-- uses: export_cells
WITH leads AS (
    SELECT source, cell AS lead_id,
        max(line_id) FILTER (export_day = DATE '2024-01-14') AS old_line,
        max(line_id) FILTER (export_day = DATE '2024-01-15') AS new_line
    FROM export_cells WHERE column_name = 'id' AND cell <> '' GROUP BY ALL
)
SELECT l.source, lead_id, 'changed' AS change_kind,
    string_agg(a.column_name, ',' ORDER BY a.column_name) AS changed_columns,
    CAST(count(*) AS INT) AS changed_count
FROM leads l
JOIN export_cells a ON a.line_id = old_line
JOIN export_cells b ON (b.line_id, b.column_name) = (new_line, a.column_name)
WHERE (a.cell, lead_id) <> (b.cell, lead_id)
GROUP BY ALL
UNION ALL
SELECT source, lead_id, CASE WHEN old_line IS NULL THEN 'added' ELSE 'removed' END, NULL, NULL
FROM leads WHERE (old_line IS NULL) <> (new_line IS NULL)
