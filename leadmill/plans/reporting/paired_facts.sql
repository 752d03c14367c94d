-- uses: paying_days
-- The facts of the report day without `fact_index`, whose order is open.
SELECT DATE '2024-01-15' AS fact_date, coalesce(paid, 0)::DOUBLE AS oplata_summa,
    coalesce(planned, 0)::DOUBLE AS oplata_credit_summa, coalesce(p.id, n.id) AS id,
    coalesce(p.contacts_0_responsible_user, n.contacts_0_responsible_user) AS contacts_0_responsible_user,
    responsible_user, lead_pervichkavtorichka, coalesce(p.etap_sdelki, n.etap_sdelki) AS etap_sdelki,
    coalesce(p.price, 0) AS price, coalesce(p.klinika, n.klinika) AS klinika,
    coalesce(p.lead_klinika, n.lead_klinika) AS lead_klinika,
    coalesce(p.lead_konsdoktor_perv_doktor, n.lead_konsdoktor_perv_doktor) AS lead_konsdoktor_perv_doktor,
    coalesce(p.lead_data_1oj_konsultatsii, n.lead_data_1oj_konsultatsii) AS lead_data_1oj_konsultatsii,
    coalesce(paid_slots, 0) AS leads_with_summa, leads_count,
    floor(leads_with_summa / leads_count * 100 * 10) / 10 AS conversion
FROM (
    SELECT *, count(*) OVER (PARTITION BY responsible_user, lead_pervichkavtorichka) AS leads_count
    FROM wide_leads
    WHERE created_at = DATE '2024-01-15' AND responsible_user IN (SELECT manager FROM roster)
        AND lead_pervichkavtorichka IN ('Первичка', 'Вторичка')
) n
LEFT JOIN (SELECT *, unnest(range(copies)) FROM paying_days WHERE pay_date = DATE '2024-01-15') p
    USING (responsible_user, lead_pervichkavtorichka)
