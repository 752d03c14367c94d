-- uses: export_cells
WITH classed AS (
    SELECT *, contains(upper(column_name), '_DATA_') AS is_dated, CASE
        WHEN cell IS NULL THEN NULL
        WHEN is_dated THEN 5
        WHEN regexp_full_match(cell, '\d+') THEN 1
        WHEN regexp_full_match(lower(cell), ' *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *') THEN 2
        WHEN regexp_matches(cell, '^\d{4}-\d\d-\d\d') THEN 5
        WHEN lower(cell) IN ('true', 'false') THEN 4
        ELSE 3 END AS strength
    FROM export_cells
), measured AS (
    SELECT source, export_day, column_name, max(strength) AS strongest,
        min(strength) FILTER (cell <> '' OR is_dated) AS low,
        max(strength) FILTER (cell <> '' OR is_dated) AS high,
        count(cell) AS cells, count(*) FILTER (cell = '') AS empty_cells,
        ['Int64', 'Float64', 'String', 'Boolean', 'Date'] AS type_names
    FROM classed GROUP BY source, export_day, column_name
)
SELECT source, export_day, column_name, type_names[coalesce(strongest, 3)] AS column_type,
    type_names[CASE WHEN low = high OR high = 2 THEN high ELSE 3 END] AS corrected_type,
    cells, empty_cells
FROM measured
