-- uses: patient_identity_clusters, lead_revenues
SELECT cluster_source, cluster_id, cluster_size AS contacts, count(DISTINCT c.source)::INT AS sources,
    first(trimmed ORDER BY length(trimmed) DESC NULLS LAST, trimmed) AS name, count(l.id) AS leads,
    min(created_at) AS first_lead_on, coalesce(sum(lead_revenue), 0)::DOUBLE AS revenue
FROM patient_identity_clusters c
JOIN (
    SELECT source, id, nullif(trim(name, ' '), '') AS trimmed FROM current_parties WHERE entity = 'contact'
) USING (source, id)
LEFT JOIN lead_revenues l ON l.source = c.source AND l.contacts_0_id = c.id
GROUP BY ALL
