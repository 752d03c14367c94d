WITH facts AS (
    SELECT *, coalesce(sum(oplata_summa::DECIMAL(28, 6)) OVER whole_month
        + max(oplata_credit_summa::DECIMAL(28, 6)) OVER whole_month, 0)::DOUBLE AS month_total
    FROM fact_history WHERE responsible_user IN (SELECT manager FROM roster)
    WINDOW whole_month AS (PARTITION BY responsible_user, date_trunc('month', fact_date))
)
SELECT fact_date, responsible_user, lead_pervichkavtorichka, max(leads_count) AS leads_count,
    max(leads_with_summa) AS leads_with_summa, sum(oplata_summa) AS oplata_summa,
    sum(oplata_credit_summa) AS oplata_credit_summa, max(conversion) AS conversion, month_total
FROM facts GROUP BY ALL
