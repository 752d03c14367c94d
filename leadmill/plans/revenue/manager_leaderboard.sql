-- uses: lead_payments
WITH placed AS (
    SELECT source, month_start, responsible_user, sum(amount)::DOUBLE AS revenue,
        count(DISTINCT id) AS paying_leads,
        rank() OVER (PARTITION BY source, month_start ORDER BY sum(amount) DESC)::INT AS place
    FROM lead_payments JOIN distinct_leads USING (source, id)
    WHERE responsible_user IS NOT NULL
    GROUP BY source, month_start, responsible_user
)
SELECT this.*, earlier.place AS previous_place
FROM placed this
LEFT JOIN placed earlier ON earlier.source = this.source
    AND earlier.responsible_user = this.responsible_user
    AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
WHERE this.place <= 10
