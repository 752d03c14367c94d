-- uses: lead_versions
WITH entries AS (
    SELECT source, id, updated_at, unnest(custom_fields_values) AS entry,
        generate_subscripts(custom_fields_values, 1) AS place
    FROM lead_versions
), slots AS (
    SELECT e.source, id, updated_at, regexp_extract(name, '\d+')::INT AS slot,
        first(entry.vals[1].value_json ORDER BY place) FILTER (name LIKE 'Дата%') AS date_json,
        first(entry.vals[1].value_json ORDER BY place) FILTER (name LIKE 'Сумма%') AS amount_json
    FROM entries e
    JOIN field_catalog c ON c.source = e.source AND c.entity = 'lead' AND c.field_id = entry.field_id
    WHERE regexp_full_match(name, '(Дата|Сумма) оплаты ([1-9]|1\d|2[0-5])') AND len(entry.vals) > 0
    GROUP BY ALL
), read AS (
    SELECT *, TRY_CAST(regexp_extract(replace(date_json, '"', ''), '^\d{1,11}$') AS BIGINT) AS paid_at,
        TRY_CAST(regexp_extract(replace(amount_json, '"', ''), '^-?\d{1,12}([.]\d{1,2})?$')
                 AS DECIMAL(14, 2)) AS amount
    FROM slots
)
SELECT source, id, updated_at, slot, DATE '1970-01-01' + ((paid_at + 10800) // 86400)::INT AS pay_date,
    amount
FROM read WHERE paid_at > 0 AND amount <> 0
