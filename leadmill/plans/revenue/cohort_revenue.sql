-- uses: lead_payments
WITH cohorts AS (
    SELECT source, id, date_trunc('month', created_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY source, cohort_month) AS cohort_leads
    FROM distinct_leads
)
SELECT source, cohort_month, date_diff('month', cohort_month, month_start)::INT AS age_months,
    cohort_leads, count(DISTINCT id) AS paying_leads, sum(amount)::DOUBLE AS revenue,
    sum(sum(amount)) OVER (PARTITION BY source, cohort_month ORDER BY month_start)::DOUBLE / cohort_leads
        AS revenue_per_lead
FROM cohorts JOIN lead_payments USING (source, id)
WHERE month_start >= cohort_month
GROUP BY source, cohort_month, month_start, cohort_leads
