-- uses: lead_base_enriched
SELECT source, id, doc_id, n.updated_at, n.status_id, b.price, responsible_user, etap_sdelki, deliveries
FROM newest_leads n JOIN lead_base_enriched b USING (source, id)
JOIN (SELECT source, id, count(*) AS deliveries FROM lead_docs GROUP BY ALL) USING (source, id)
