-- uses: flat_cells
SELECT source, column_name, leads, count(nullif(cell, '')) AS filled,
    count(DISTINCT nullif(cell, '')) AS distinct_values
FROM flat_cells JOIN (SELECT source, count(*) AS leads FROM newest_leads GROUP BY ALL) USING (source)
WHERE origin = 'docs'
GROUP BY ALL
