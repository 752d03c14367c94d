-- uses: lead_versions, newest_leads
SELECT h.source, from_user_id, to_user_id, f.name AS from_name, t.name AS to_name,
    count(*) AS handovers, count(DISTINCT h.id) AS leads,
    count(DISTINCT h.id) FILTER (n.status_id = 900) AS won_leads
FROM (
    SELECT source, id, coalesce(responsible_user_id, 0) AS to_user_id,
        lag(to_user_id) OVER (PARTITION BY source, id ORDER BY updated_at) AS from_user_id
    FROM lead_versions
) h
JOIN newest_leads n USING (source, id)
LEFT JOIN crm_users f ON f.source = h.source AND f.id = nullif(from_user_id, 0)
LEFT JOIN crm_users t ON t.source = h.source AND t.id = nullif(to_user_id, 0)
WHERE from_user_id <> to_user_id
GROUP BY ALL
