-- uses: paying_days
SELECT source, id, pay_date, responsible_user, coalesce(price, 0) AS price, paid::DOUBLE AS paid,
    paid_slots::INT AS paid_slots, planned::DOUBLE AS planned
FROM paying_days
