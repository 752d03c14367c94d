-- uses: payment_slots
SELECT *, date_trunc('month', pay_date)::DATE AS month_start
FROM payment_slots WHERE pay_date IS NOT NULL AND amount <> 0
