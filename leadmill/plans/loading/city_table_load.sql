-- uses: loaded_cells
SELECT source, column_name, column_type, row_count, count(loaded) AS filled,
    count(DISTINCT loaded) AS distinct_values,
    count(*) FILTER (cell <> '' AND loaded IS NULL) AS misfits, rejected_records
FROM loaded_cells JOIN (
    SELECT source, count(cells) AS row_count,
        count(*) FILTER (line_no <> 0 AND cells IS NULL) AS rejected_records
    FROM export_records WHERE export_day = DATE '2024-01-15' GROUP BY ALL
) USING (source)
GROUP BY ALL
