-- uses: employments
SELECT entity, source, id, name, responsible_user, fetches, coalesce(links, 0) AS links
FROM current_parties
LEFT JOIN (
    SELECT 'contact' AS entity, source, contact_id AS id, count(*) AS links
    FROM employments GROUP BY ALL
    UNION ALL
    SELECT 'company', source, company_id, count(*) FROM employments GROUP BY ALL
) USING (entity, source, id)
