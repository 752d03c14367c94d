WITH reported AS (
    SELECT fact_date, count(*) AS fact_rows, coalesce(sum(oplata_summa), 0) AS paid,
        count(DISTINCT leads_count) > 1 AS is_disputed, max(leads_count) AS new_leads,
        if(
            bool_or(0 <> oplata_summa OR 0 <> oplata_credit_summa OR 0 <> price OR 0 <> leads_with_summa),
            count(DISTINCT [id]),
            1
        ) AS payers
    FROM fact_history
    GROUP BY fact_date, responsible_user, lead_pervichkavtorichka
), counted AS (
    SELECT *, greatest(round(fact_rows / payers / nullif(new_leads, 0)), 1)::BIGINT AS seen,
        quantile_disc(seen, 0.5) OVER (PARTITION BY fact_date) AS day_loads
    FROM reported
), days AS (
    SELECT unnest(generate_series(min(fact_date), DATE '2024-01-15', INTERVAL 1 DAY))::DATE AS fact_date
    FROM fact_history
)
SELECT fact_date, coalesce(max(day_loads), 0) AS loads, coalesce(sum(fact_rows), 0)::BIGINT AS fact_rows,
    coalesce(sum(fact_rows - ceil(fact_rows / least(seen, day_loads))), 0)::BIGINT AS surplus_rows,
    coalesce(sum(paid - paid / least(seen, day_loads)), 0) AS surplus_paid,
    count(*) FILTER (is_disputed) AS disputed_groups
FROM days FULL JOIN counted USING (fact_date)
GROUP BY ALL
