-- uses: column_type_inference
-- The cells of the report day, each with the text of the value that is loaded from it.
SELECT source, line_id, column_name, column_type, cell, CASE column_type
    WHEN 'Int64' THEN TRY_CAST(cell AS BIGINT)::VARCHAR
    WHEN 'Float64' THEN TRY_CAST(cell AS DOUBLE)::VARCHAR
    WHEN 'Boolean' THEN CASE lower(cell) WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END
    WHEN 'Date' THEN TRY_CAST(regexp_extract(cell, '^\d{4}-\d\d-\d\d$') AS DATE)::VARCHAR
    ELSE nullif(cell, '') END AS loaded
FROM export_cells JOIN column_type_inference USING (source, column_name)
WHERE export_day = DATE '2024-01-15'
