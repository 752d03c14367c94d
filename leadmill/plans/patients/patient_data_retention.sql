-- uses: newest_leads
WITH lead_expiry AS (
    SELECT source, id, coalesce(status_id IN (900, 901) AND updated_at < 1673805600, false) AS expired
    FROM newest_leads
), contact_expiry AS (
    SELECT source, link.id AS id, bool_and(expired) AS expired
    FROM (SELECT source, expired, unnest(contacts) AS link FROM lead_docs JOIN lead_expiry USING (source, id))
    GROUP BY ALL
), documents AS (
    SELECT 'lead' AS entity, doc_id, source, id, expired, name, custom_fields_values
    FROM lead_docs JOIN lead_expiry USING (source, id)
    UNION ALL
    SELECT 'contact', doc_id, source, id, coalesce(expired, false), name, custom_fields_values
    FROM crm_contacts LEFT JOIN contact_expiry USING (source, id)
), harmless AS (
    SELECT entity, source, field_id, true AS is_harmless FROM field_catalog WHERE entity = 'lead'
    GROUP BY entity, source, field_id
    HAVING count(*) FILTER (lower(field_type) IN ('text', 'textarea')) = 0
), entries AS (
    SELECT entity, doc_id, source, expired,
        unnest([entry.field_id FOR entry IN custom_fields_values]) AS field_id,
        generate_subscripts(custom_fields_values, 1) AS place
    FROM documents
), remaining AS (
    SELECT entity, doc_id, string_agg(coalesce(field_id, 0), ',' ORDER BY place) AS field_ids
    FROM entries LEFT JOIN harmless USING (entity, source, field_id)
    WHERE NOT expired OR is_harmless
    GROUP BY ALL
)
SELECT entity, doc_id, source, id, expired, CASE WHEN NOT expired THEN name END AS name,
    coalesce(field_ids, '') AS field_ids
FROM documents LEFT JOIN remaining USING (entity, doc_id)
