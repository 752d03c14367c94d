-- uses: lead_payments
SELECT (4 - bit_count(grouping(month_start, source, lead_klinika, pay_method)))::INT AS depth,
    month_start, source, lead_klinika AS clinic, pay_method, count(*) AS payments,
    count(DISTINCT lead_key) AS paying_leads, sum(amount)::DOUBLE AS revenue,
    sum(least(amount, 0))::DOUBLE AS refunds
FROM (SELECT *, source || id AS lead_key FROM lead_payments JOIN distinct_leads USING (source, id))
GROUP BY ROLLUP (month_start, source, lead_klinika, pay_method)
HAVING count(*) > 0
