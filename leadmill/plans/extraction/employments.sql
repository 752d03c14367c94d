-- uses: current_parties
SELECT DISTINCT e.source, contact_id, company_id
FROM (SELECT source, id AS contact_id, unnest(companies).id AS company_id FROM current_parties) e
JOIN crm_companies c ON c.source = e.source AND c.id = company_id
