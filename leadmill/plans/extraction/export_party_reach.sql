-- uses: lead_records, current_parties
WITH exported AS (SELECT source, contacts, companies FROM lead_records WHERE origin = 'pages'),
listed AS (
    SELECT 'contact' AS entity, source, unnest(contacts).id AS id FROM exported
    UNION SELECT 'company', source, unnest(companies).id FROM exported
), wanted AS (
    SELECT * FROM listed
    UNION SELECT 'company', source, unnest(companies).id
    FROM current_parties JOIN listed USING (entity, source, id)
)
SELECT source, entity, sum(fetches)::BIGINT AS fetches, count(*) AS parties,
    count(wanted.id) AS reached, sum(p.fetches)::BIGINT - count(wanted.id) AS unneeded_fetches
FROM current_parties p LEFT JOIN wanted USING (entity, source, id)
GROUP BY source, entity
