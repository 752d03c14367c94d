SELECT p.*, u.name AS responsible_user, count(*) OVER party AS fetches
FROM (
    SELECT 'contact' AS entity, * FROM crm_contacts
    UNION ALL BY NAME
    SELECT 'company' AS entity, * FROM crm_companies
) p
LEFT JOIN crm_users u ON u.source = p.source AND u.id = nullif(p.responsible_user_id, 0)
WINDOW party AS (PARTITION BY p.entity, p.source, p.id)
QUALIFY doc_id = max(doc_id) OVER party
