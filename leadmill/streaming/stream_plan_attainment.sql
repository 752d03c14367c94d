-- uses: roster_load
SELECT clinic, manager, month_start, fact_rows, month_revenue, monthly_plan,
    if(month_revenue = 0, 0, month_revenue / nullif(monthly_plan, 0) * 100) AS attainment
FROM roster_load JOIN (
    SELECT responsible_user AS manager, date_trunc('month', fact_date)::DATE AS month_start,
        count(*) AS fact_rows, coalesce(
            sum(oplata_summa::DECIMAL(28, 6)) + max(oplata_credit_summa::DECIMAL(28, 6)), 0
        )::DOUBLE AS month_revenue
    FROM fact_history GROUP BY ALL
) USING (manager)
