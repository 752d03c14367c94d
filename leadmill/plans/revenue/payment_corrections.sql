-- uses: version_payments
WITH edits AS (
    SELECT source, id, updated_at, lead(updated_at) OVER in_order AS corrected_at,
        lead(updated_by) OVER in_order AS corrected_by
    FROM lead_versions WINDOW in_order AS (PARTITION BY source, id ORDER BY updated_at)
)
SELECT e.source, e.id, a.slot, corrected_at, corrected_by, a.pay_date AS old_date,
    a.amount::DOUBLE AS old_amount, b.pay_date AS new_date, b.amount::DOUBLE AS new_amount
FROM edits e JOIN version_payments a USING (source, id, updated_at)
LEFT JOIN version_payments b
    ON b.source = e.source AND b.id = e.id AND b.updated_at = corrected_at AND b.slot = a.slot
WHERE corrected_at IS NOT NULL AND (a.pay_date = b.pay_date AND a.amount = b.amount) IS NOT TRUE
