-- uses: distinct_leads
SELECT *, TRY_CAST(regexp_extract(amount_text, '^-?\d{1,12}([.]\d{1,2})?$') AS DECIMAL(14, 2)) AS amount
FROM (
    SELECT source, id, unnest(range(1, 7))::INT AS slot,
        unnest([*COLUMNS('^lead_data_plan_oplaty_')]) AS due_date,
        unnest([*COLUMNS('^lead_summa_plan_oplaty_')]) AS amount_text
    FROM distinct_leads
)
WHERE due_date IS NOT NULL
