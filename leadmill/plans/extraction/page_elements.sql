-- uses: page_lists
SELECT page_id, source, generate_subscripts(listed, 1) - 1 AS pos, unnest(listed) AS element
FROM page_lists
