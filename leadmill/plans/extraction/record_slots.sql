-- uses: lead_records, current_parties
WITH lists AS (
    SELECT origin, record, source, id AS lead_id, 'contacts' AS prefix, 'contact' AS entity,
        contacts AS links
    FROM lead_records
    UNION ALL
    SELECT origin, record, source, id, 'companies', 'company', companies FROM lead_records
    UNION ALL
    SELECT origin, record, l.source, l.id, 'contacts_' || place || '_companies', 'company', p.companies
    FROM (
        SELECT origin, record, source, id, generate_subscripts(contacts, 1) - 1 AS place,
            unnest(contacts).id AS contact_id
        FROM lead_records
    ) l
    JOIN current_parties p ON p.entity = 'contact' AND p.source = l.source AND p.id = contact_id
), places AS (
    SELECT *, unnest(range(greatest(len(links), 1))) AS place FROM lists
)
SELECT origin, record, s.entity, p.id AS found_id, s.source, lead_id, prefix || '_' || place AS slot,
    coalesce(p.id, 0) AS party_id, p.name, p.responsible_user
FROM places s
LEFT JOIN current_parties p
    ON p.entity = s.entity AND p.source = s.source AND p.id = links[place + 1].id
