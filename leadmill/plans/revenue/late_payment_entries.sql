-- uses: version_payments, newest_leads
SELECT source, id, slot, pay_date, amount::DOUBLE AS amount, seen_on, (seen_on - pay_date)::INT AS days_late
FROM (
    SELECT *, DATE '1970-01-01'
        + ((min(updated_at) OVER (PARTITION BY source, id, slot, pay_date) + 10800) // 86400)::INT AS seen_on
    FROM version_payments
)
JOIN newest_leads USING (source, id, updated_at)
WHERE seen_on > pay_date
