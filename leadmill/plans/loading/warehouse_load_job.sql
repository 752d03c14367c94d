-- uses: combined_records
WITH leads AS (
    SELECT loaded['responsible_user'] AS responsible_user,
        loaded['lead_PervichkaVtorichka'] AS lead_pervichkavtorichka,
        loaded['created_at'] = '2024-01-15' AS is_new,
        [[coalesce(TRY_CAST(regexp_extract(loaded['lead_Summa_' || slots.infix || i],
                                           '^-?\d{1,12}([.]\d{1,2})?$') AS DECIMAL(14, 2)), 0)
          FOR i IN generate_series(1, slots.size)
          IF loaded['lead_Data_' || slots.infix || i] = '2024-01-15']
         FOR slots IN [{'infix': 'oplaty_', 'size': 25}, {'infix': 'plan_oplaty_', 'size': 6}]
        ] AS amounts
    FROM combined_records
    WHERE responsible_user IN (SELECT manager FROM roster)
        AND lead_pervichkavtorichka IN ('Первичка', 'Вторичка')
), facts AS (
    SELECT DATE '2024-01-15' AS fact_date, responsible_user, lead_pervichkavtorichka,
        coalesce(list_sum(p.amounts[1]), 0)::DOUBLE AS oplata_summa,
        coalesce(list_sum(p.amounts[2]), 0)::DOUBLE AS oplata_credit_summa, leads_count,
        floor(coalesce(len([a FOR a IN p.amounts[1] IF a <> 0]), 0) / leads_count * 100 * 10) / 10
            AS conversion
    FROM (
        SELECT *, count(*) OVER (PARTITION BY responsible_user, lead_pervichkavtorichka) AS leads_count
        FROM leads WHERE is_new
    )
    LEFT JOIN (SELECT * FROM leads WHERE len(amounts[1]) > 0) p
        USING (responsible_user, lead_pervichkavtorichka)
    UNION ALL BY NAME
    SELECT * FROM fact_history WHERE fact_date <> DATE '2024-01-15'
)
SELECT fact_date, responsible_user, lead_pervichkavtorichka, count(*) AS fact_rows,
    sum(oplata_summa) AS paid, sum(oplata_credit_summa) AS planned,
    max(leads_count) AS leads_count, max(conversion) AS conversion
FROM facts GROUP BY ALL
