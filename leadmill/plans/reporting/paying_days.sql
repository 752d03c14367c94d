-- uses: payment_slots, planned_slots
SELECT l.*, pay_date, paid, paid_slots, coalesce(due, 0) AS planned
FROM distinct_leads l
JOIN (
    SELECT source, id, pay_date, coalesce(sum(amount), 0) AS paid, count(nullif(amount, 0)) AS paid_slots
    FROM payment_slots WHERE pay_date IS NOT NULL GROUP BY ALL
) USING (source, id)
LEFT JOIN (
    SELECT source, id, due_date AS pay_date, sum(amount) AS due FROM planned_slots GROUP BY ALL
) USING (source, id, pay_date)
WHERE lead_pervichkavtorichka IN ('Первичка', 'Вторичка')
