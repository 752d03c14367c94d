-- uses: lead_payments
SELECT l.*, coalesce(total, 0) AS lead_revenue, coalesce(largest > 0, false) AS has_paid
FROM distinct_leads l LEFT JOIN (
    SELECT source, id, sum(amount) AS total, max(amount) AS largest FROM lead_payments GROUP BY ALL
) USING (source, id)
