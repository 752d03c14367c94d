-- uses: distinct_leads, lead_payments
WITH leads AS (
    SELECT source, lead_pervichkavtorichka AS segment, (
        SELECT min(pay_date) FROM lead_payments p WHERE p.source = l.source AND p.id = l.id
            AND amount > 0 AND pay_date BETWEEN created_at AND DATE '2024-01-15'
    ) AS paid_on,
    if(status_id = 901 AND closed_at BETWEEN created_at AND DATE '2024-01-15', closed_at, NULL) AS lost_on,
    created_at
    FROM distinct_leads l WHERE created_at <= DATE '2024-01-15'
), ages AS (
    SELECT source, segment, (coalesce(paid_on, lost_on, DATE '2024-01-15') - created_at)::INT AS age_days,
        count(paid_on) AS paid, count(lost_on) FILTER (paid_on IS NULL) AS lost, count(*) AS leads
    FROM leads GROUP BY ALL
), risks AS (
    SELECT source, segment, age_days,
        sum(leads) OVER (PARTITION BY source, segment ORDER BY age_days DESC)::BIGINT AS at_risk,
        paid, lost, leads - paid - lost AS undecided
    FROM ages
), waiting AS (
    SELECT *, product(1 - (paid + lost) / at_risk) OVER by_age AS waiting_share,
        coalesce(product(1 - (paid + lost) / at_risk)
            OVER (by_age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS earlier
    FROM risks WINDOW by_age AS (PARTITION BY source, segment ORDER BY age_days)
)
SELECT * EXCLUDE (earlier), sum(paid / at_risk * earlier) OVER by_age AS paid_share,
    sum(lost / at_risk * earlier) OVER by_age AS lost_share
FROM waiting WINDOW by_age AS (PARTITION BY source, segment ORDER BY age_days)
