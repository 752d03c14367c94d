SELECT old_index, row_number() OVER (ORDER BY fact_date, old_index) AS fact_index, copies, fact_date,
    id, responsible_user, oplata_summa
FROM (
    SELECT * EXCLUDE (fact_index), min(fact_index) AS old_index, count(*) AS copies
    FROM fact_history GROUP BY ALL
)
