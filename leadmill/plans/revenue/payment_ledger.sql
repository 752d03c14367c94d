-- uses: lead_payments
SELECT source, id, slot, pay_date, amount::DOUBLE AS amount, pay_method, pay_kind,
    row_number() OVER in_order::INT AS payment_no, sum(amount) OVER in_order::DOUBLE AS paid_so_far,
    (pay_date - lag(pay_date) OVER in_order)::INT AS days_since_previous
FROM lead_payments
WINDOW in_order AS (PARTITION BY source, id ORDER BY pay_date, slot)
