-- uses: lead_revenues
SELECT source, id, responsible_user, priced::DOUBLE AS price, lead_revenue::DOUBLE AS paid,
    balance::DOUBLE AS stated, (balance - priced + lead_revenue)::DOUBLE AS difference
FROM (
    SELECT *, round(coalesce(price, 0)::DECIMAL(28, 8), 2) AS priced,
        TRY_CAST(regexp_extract(coalesce(lead_ostatok_k_oplate, lead_ostatok_k_oplate__2),
                                '^-?\d{1,12}([.]\d{1,2})?$') AS DECIMAL(14, 2)) AS balance
    FROM lead_revenues
)
WHERE difference <> 0
