-- uses: newest_leads
SELECT source, id, pipeline_id, created_at, updated_at
FROM newest_leads
WHERE (source = 'msc' AND pipeline_id = 101 OR source = 'spb' AND pipeline_id IN (201, 202, 203))
    AND created_at <= 1705341600 AND updated_at <= 1705341600
