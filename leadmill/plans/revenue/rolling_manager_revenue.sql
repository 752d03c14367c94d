-- uses: lead_payments
WITH paid AS (
    SELECT responsible_user, source || id AS lead_key, pay_date, amount
    FROM lead_payments JOIN distinct_leads USING (source, id)
    WHERE responsible_user IS NOT NULL AND pay_date <= DATE '2024-01-15'
), days AS (
    SELECT responsible_user,
        unnest(generate_series(min(pay_date), DATE '2024-01-15', INTERVAL 1 DAY))::DATE AS pay_date
    FROM paid GROUP BY responsible_user
), windows AS (
    SELECT * REPLACE (pay_date + age AS pay_date) FROM (SELECT *, unnest(range(28))::INT AS age FROM paid)
)
SELECT responsible_user, pay_date, coalesce(sum(amount) FILTER (age = 0), 0)::DOUBLE AS revenue,
    coalesce(sum(amount) FILTER (age < 7), 0)::DOUBLE AS revenue_7d,
    coalesce(sum(amount), 0)::DOUBLE AS revenue_28d, count(DISTINCT lead_key) AS paying_leads_28d
FROM days LEFT JOIN windows USING (responsible_user, pay_date)
GROUP BY ALL
