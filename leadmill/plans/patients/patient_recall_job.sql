-- uses: patient_identity_clusters, contact_phones, newest_leads
WITH leads AS (
    SELECT l.*, cluster_source, cluster_id
    FROM newest_leads l
    JOIN patient_identity_clusters c ON c.source = l.source AND c.id = l.contacts[1].id
), epochs AS (
    SELECT cluster_source, cluster_id, source, id, responsible_user_id, TRY_CAST(
        regexp_extract(replace(unnest(entry.vals).value_json, '"', ''), '^\d{1,11}$') AS BIGINT
    ) AS epoch
    FROM (SELECT *, unnest(custom_fields_values) AS entry FROM leads)
    SEMI JOIN (SELECT * RENAME (source AS owner) FROM field_catalog) f ON owner = source
        AND entity = 'lead' AND field_id = entry.field_id AND f.name = 'Дата проф. осмотра'
), due AS (
    SELECT *, DATE '1970-01-01' + ((epoch + 10800) // 86400)::INT AS due_on
    FROM epochs WHERE epoch > 0 AND due_on <= DATE '2024-01-15'
    QUALIFY row_number() OVER (PARTITION BY cluster_source, cluster_id ORDER BY due_on DESC, source, id) = 1
), phones AS (
    SELECT cluster_source, cluster_id, min(phone) AS phone
    FROM contact_phones JOIN patient_identity_clusters USING (source, id)
    WHERE phone IN (SELECT phone FROM contact_phones GROUP BY phone HAVING count(DISTINCT (source, id)) <= 20)
    GROUP BY ALL
)
SELECT d.cluster_source, d.cluster_id, due_on, (DATE '2024-01-15' - due_on)::INT AS days_overdue,
    d.source, d.id AS lead_id, u.name AS manager, phone
FROM due d
LEFT JOIN phones USING (cluster_source, cluster_id)
LEFT JOIN crm_users u ON u.source = d.source AND u.id = nullif(responsible_user_id, 0)
WHERE NOT EXISTS (
    SELECT 1 FROM leads l
    WHERE l.cluster_source = d.cluster_source AND l.cluster_id = d.cluster_id AND (
        list_contains([tag.name FOR tag IN tags], 'не звонить') OR created_at >= epoch(due_on) - 10800
    )
)
