-- uses: export_records
-- The cells of good records, and a null cell for every name of every header.
SELECT source, export_day, line_id, column_name, cell
FROM (
    SELECT source, export_day, line_id, unnest(header) AS column_name, unnest(cells) AS cell,
        generate_subscripts(header, 1) AS place
    FROM export_records WHERE line_no = 0 OR cells IS NOT NULL
)
QUALIFY place = max(place) OVER (PARTITION BY line_id, column_name)
