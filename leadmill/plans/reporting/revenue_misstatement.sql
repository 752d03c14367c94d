-- uses: paying_days
WITH days AS (
    SELECT responsible_user, lead_pervichkavtorichka, pay_date, sum(paid) AS once,
        sum(paid * copies) AS repeated
    FROM paying_days WHERE paid_slots > 0 AND responsible_user IN (SELECT manager FROM roster)
    GROUP BY ALL
), created AS (
    SELECT responsible_user, lead_pervichkavtorichka, created_at AS pay_date, count(*) AS n
    FROM wide_leads GROUP BY ALL
)
SELECT responsible_user, date_trunc('month', pay_date)::DATE AS month_start,
    sum(once)::DOUBLE AS true_revenue, coalesce(sum(n * repeated), 0)::DOUBLE AS reported_revenue,
    coalesce(sum(once) FILTER (n IS NULL), 0)::DOUBLE AS lost_revenue,
    coalesce(sum(n * repeated - once), 0)::DOUBLE AS added_revenue
FROM days LEFT JOIN created USING (responsible_user, lead_pervichkavtorichka, pay_date)
GROUP BY ALL
