-- uses: lead_payments, roster_load
SELECT clinic, manager, pay_date, day_revenue, month_to_date,
    month_to_date / day(pay_date) * day(last_day(pay_date)) AS projected,
    month_to_date / nullif(monthly_plan, 0) * 100 AS attainment,
    month_to_date >= nullif(monthly_plan, 0) AS plan_reached
FROM roster_load JOIN (
    SELECT responsible_user AS manager, pay_date, sum(amount)::DOUBLE AS day_revenue,
        sum(sum(amount)) OVER (PARTITION BY manager, month_start ORDER BY pay_date)::DOUBLE AS month_to_date
    FROM lead_payments JOIN distinct_leads USING (source, id)
    GROUP BY manager, month_start, pay_date
) USING (manager)
