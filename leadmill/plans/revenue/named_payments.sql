-- uses: version_payments, newest_leads
SELECT l.source, l.id AS lead_id, slot, pay_date, amount::DOUBLE AS amount,
    u.id AS user_id, u.name AS manager_name, s.name AS stage_name, f.name AS funnel_name,
    c.id AS contact_id, c.name AS patient_name
FROM newest_leads l
JOIN version_payments p ON p.source = l.source AND p.id = l.id AND p.updated_at = l.updated_at
LEFT JOIN crm_users u ON u.source = l.source AND u.id = nullif(l.responsible_user_id, 0)
LEFT JOIN crm_stages s
    ON s.source = l.source AND s.pipeline_id = nullif(l.pipeline_id, 0) AND s.id = nullif(l.status_id, 0)
LEFT JOIN crm_funnels f ON f.source = s.source AND f.id = s.pipeline_id
LEFT JOIN (
    SELECT source, id, name FROM crm_contacts QUALIFY doc_id = max(doc_id) OVER (PARTITION BY source, id)
) c ON c.source = l.source AND c.id = nullif(l.contacts[1].id, 0)
