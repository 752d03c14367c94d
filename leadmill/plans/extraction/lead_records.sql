-- uses: newest_leads, page_leads
-- The leads that get flattened: the current documents, and the exported leads of the pages.
SELECT 'docs' AS origin, CAST(id AS VARCHAR) AS record, * FROM newest_leads
UNION ALL BY NAME
SELECT 'pages' AS origin, page_id || '/' || pos AS record, * REPLACE (coalesce(id, 0) AS id)
FROM page_leads
WHERE (source = 'msc' AND pipeline_id = 101 OR source = 'spb' AND pipeline_id IN (201, 202, 203))
    AND created_at <= 1705341600 AND updated_at <= 1705341600
