-- uses: newest_leads, employments
WITH ties AS (
    SELECT source, id, company_id, bool_or(is_direct) AS is_direct
    FROM (
        SELECT source, id, unnest(companies).id AS company_id, true AS is_direct FROM newest_leads
        UNION ALL
        SELECT source, id, company_id, false
        FROM (SELECT source, id, unnest(contacts).id AS contact_id FROM newest_leads)
        JOIN employments USING (source, contact_id)
    )
    GROUP BY ALL
)
SELECT source, company_id, c.name, count(id) AS leads, count(*) FILTER (is_direct) AS direct_leads,
    count(*) FILTER (status_id = 900) AS won_leads,
    coalesce(sum(price) FILTER (status_id = 900), 0) AS won_price
FROM (SELECT source, id AS company_id, name FROM current_parties WHERE entity = 'company') c
LEFT JOIN ties USING (source, company_id)
LEFT JOIN newest_leads USING (source, id)
GROUP BY ALL
