-- uses: paying_days
SELECT fact_date, responsible_user, lead_pervichkavtorichka, count(is_new) AS leads_count,
    count(*) FILTER (paid_slots > 0) AS leads_with_summa, sum(paid)::DOUBLE AS oplata_summa,
    sum(planned)::DOUBLE AS oplata_credit_summa,
    CASE WHEN leads_count = 0 THEN 0 ELSE floor(leads_with_summa / leads_count * 100 * 10) / 10 END
        AS conversion
FROM (
    SELECT pay_date AS fact_date, responsible_user, lead_pervichkavtorichka, NULL AS is_new, paid,
        paid_slots, planned
    FROM paying_days
    UNION ALL
    SELECT created_at, responsible_user, lead_pervichkavtorichka, 1, 0, 0, 0 FROM distinct_leads
)
WHERE fact_date <= DATE '2024-01-15' AND responsible_user IN (SELECT manager FROM roster)
    AND lead_pervichkavtorichka IN ('Первичка', 'Вторичка')
GROUP BY fact_date, responsible_user, lead_pervichkavtorichka
