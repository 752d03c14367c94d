-- uses: loaded_cells
SELECT source, map(list(column_name), list(loaded)) AS loaded, count(loaded) AS filled_cells
FROM loaded_cells
WHERE cell IS NOT NULL AND (source, column_name) <> ('spb', 'klinika')
GROUP BY source, line_id
