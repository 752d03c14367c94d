-- uses: newest_leads
WITH links AS (
    SELECT source, id, unnest(['owner', 'creator', 'updater', 'funnel', 'stage']) AS kind,
        unnest([[responsible_user_id], [created_by], [updated_by], [pipeline_id],
            [pipeline_id, status_id]]) AS target
    FROM newest_leads
    UNION ALL SELECT source, id, 'contact', [unnest(contacts).id] FROM newest_leads
    UNION ALL SELECT source, id, 'company', [unnest(companies).id] FROM newest_leads
    UNION ALL SELECT source, id, 'field', [unnest(custom_fields_values).field_id] FROM newest_leads
), targets AS (
    SELECT source, unnest(['owner', 'creator', 'updater']) AS kind, [id] AS target, 1 AS found
    FROM crm_users
    UNION SELECT source, 'funnel', [id], 1 FROM crm_funnels
    UNION SELECT source, 'stage', [pipeline_id, id], 1 FROM crm_stages
    UNION SELECT source, 'contact', [id], 1 FROM crm_contacts
    UNION SELECT source, 'company', [id], 1 FROM crm_companies
    UNION SELECT source, 'field', [field_id], 1 FROM field_catalog WHERE entity = 'lead'
)
SELECT source, kind, count(*) AS refs, count(*) - count(found) AS broken,
    count(DISTINCT target) FILTER (found IS NULL) AS broken_targets,
    count(DISTINCT id) FILTER (found IS NULL) AS leads_affected
FROM links LEFT JOIN targets USING (source, kind, target)
WHERE target[1] <> 0 AND target[-1] <> 0
GROUP BY ALL
