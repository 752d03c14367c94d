-- uses: fact_summary_history, roster_load
WITH today AS (
    SELECT *, responsible_user AS manager FROM fact_summary_history WHERE fact_date = DATE '2024-01-15'
)
SELECT clinic, manager, chat_id,
    coalesce(p.leads_count, 0) AS primary_leads, coalesce(p.leads_with_summa, 0) AS primary_sales,
    coalesce(p.conversion, 0) AS primary_conversion, coalesce(p.oplata_summa, 0) AS primary_revenue,
    coalesce(r.leads_count, 0) AS repeat_leads, coalesce(r.leads_with_summa, 0) AS repeat_sales,
    coalesce(r.oplata_summa, 0) AS repeat_revenue,
    coalesce(if(r.fact_date IS NULL, p.oplata_credit_summa, r.oplata_credit_summa), 0) AS other_payments,
    month_revenue, monthly_plan,
    if(month_revenue = 0, 0, month_revenue / nullif(monthly_plan, 0) * 100) AS attainment
FROM roster_load
JOIN (SELECT DISTINCT manager, month_total AS month_revenue FROM today) USING (manager)
LEFT JOIN (SELECT * FROM today WHERE lead_pervichkavtorichka = 'Первичка') p USING (manager)
LEFT JOIN (SELECT * FROM today WHERE lead_pervichkavtorichka = 'Вторичка') r USING (manager)
