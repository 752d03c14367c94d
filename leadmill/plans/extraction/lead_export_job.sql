-- uses: flat_cells
SELECT source, id AS lead_id, column_name, coalesce(CASE WHEN regexp_full_match(cell,
    '\d{4}([-/]\d\d[-/]|\.\d\d\.)\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
    THEN TRY_CAST(translate(cell[:10], './', '--') AS DATE)::VARCHAR END, cell) AS cell
FROM flat_cells JOIN lead_records USING (origin, source, record)
WHERE origin = 'pages' AND cell <> ''
