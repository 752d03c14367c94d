-- uses: lead_payments
SELECT source, month_start, responsible_user, CASE
        WHEN responsible_user IS NULL THEN 'no_manager'
        WHEN NOT listed THEN 'not_on_roster'
        WHEN lower(trim(lead_pervichkavtorichka, ' ')) IN ('первичка', 'вторичка') THEN 'misspelt_segment'
        ELSE 'no_segment'
    END AS reason, count(DISTINCT id) AS paying_leads, sum(amount)::DOUBLE AS revenue
FROM (SELECT *, responsible_user IN (SELECT manager FROM roster) AS listed FROM distinct_leads)
JOIN lead_payments USING (source, id)
WHERE (listed AND lead_pervichkavtorichka IN ('Первичка', 'Вторичка')) IS NOT TRUE
GROUP BY ALL
