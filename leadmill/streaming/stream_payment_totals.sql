-- uses: version_payments, newest_leads
SELECT source, pay_date, coalesce(responsible_user_id, 0) AS user_id, count(*) AS payments,
    count(DISTINCT id) AS paying_leads, sum(amount)::DOUBLE AS revenue
FROM version_payments JOIN newest_leads USING (source, id, updated_at)
GROUP BY ALL
