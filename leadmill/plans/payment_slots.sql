-- uses: distinct_leads
SELECT *, TRY_CAST(regexp_extract(amount_text, '^-?\d{1,12}([.]\d{1,2})?$') AS DECIMAL(14, 2)) AS amount
FROM (
    SELECT source, id, unnest(range(1, 26))::INT AS slot,
        unnest([*COLUMNS('^lead_data_oplaty_')]) AS pay_date,
        unnest([*COLUMNS('^lead_summa_oplaty_')]) AS amount_text,
        unnest([*COLUMNS('^lead_tip_oplaty_')]) AS pay_method,
        unnest([*COLUMNS('^lead_vid_oplaty_')]) AS pay_kind
    FROM distinct_leads
)
WHERE pay_date IS NOT NULL OR amount_text IS NOT NULL
