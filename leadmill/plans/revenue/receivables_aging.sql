-- uses: lead_payments, planned_slots
WITH covering AS (
    SELECT *, least(amount, greatest(0, coalesce(credit, 0) + amount
        - sum(amount) OVER (PARTITION BY source, id ORDER BY due_date, slot))) AS share
    FROM planned_slots LEFT JOIN (
        SELECT source, id, sum(amount) AS credit FROM lead_payments
        WHERE pay_date <= DATE '2024-01-15' GROUP BY ALL
    ) USING (source, id)
    WHERE amount > 0
)
SELECT source, id, slot, due_date, amount::DOUBLE AS due, share::DOUBLE AS covered,
    (amount - share)::DOUBLE AS owed,
    if(owed > 0, greatest(DATE '2024-01-15' - due_date, 0), 0)::INT AS days_overdue,
    CASE WHEN owed = 0 THEN 'paid' WHEN days_overdue = 0 THEN 'not_due'
         WHEN days_overdue <= 30 THEN '1-30' WHEN days_overdue <= 90 THEN '31-90' ELSE 'over_90'
    END AS age_band
FROM covering
