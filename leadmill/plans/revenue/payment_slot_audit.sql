-- uses: payment_slots
SELECT * FROM (
    SELECT source, id, slot, unnest([
        CASE WHEN pay_date IS NULL THEN 'no_date' END,
        CASE WHEN amount_text IS NULL THEN 'no_amount' END,
        CASE WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount' END,
        CASE WHEN pay_date < created_at THEN 'before_created' END,
        CASE WHEN pay_date > updated_at THEN 'after_updated' END,
        CASE WHEN pay_date IS NOT NULL AND amount <> 0
            AND slot > min(slot) OVER (PARTITION BY source, id, pay_date, amount) THEN 'double_entry' END
    ]) AS problem, pay_date AS slot_date, amount_text
    FROM payment_slots JOIN distinct_leads USING (source, id)
)
WHERE problem IS NOT NULL
