-- uses: column_type_inference
WITH grid AS (
    SELECT column_name, count(*) OVER (PARTITION BY lower(column_name)) > 1 AS case_twin,
        unnest((SELECT list(DISTINCT source) FROM column_type_inference)) AS source
    FROM (SELECT DISTINCT column_name FROM column_type_inference)
)
SELECT source, column_name, cells IS NOT NULL AS present,
    CASE WHEN present THEN column_name ELSE 'NULL AS ' || column_name END AS select_item,
    case_twin, coalesce(cells - empty_cells, 0) AS filled
FROM grid LEFT JOIN column_type_inference USING (source, column_name)
