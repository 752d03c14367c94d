-- uses: record_values
WITH read AS (
    SELECT *,
        CASE WHEN kind = 'boolean' THEN 1
             WHEN regexp_full_match(value_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN TRY_CAST(value_text AS DECIMAL(38, 12)) END AS number,
        CASE WHEN NOT regexp_full_match(value_text, '-?[0-9]+') THEN ''
             WHEN number < 0 THEN '2011-11-11'
             WHEN number <= 253402289999 THEN CAST(
                 DATE '1970-01-01' + CAST((CAST(number AS BIGINT) + 10800) // 86400 AS INT) AS VARCHAR)
             ELSE '' END AS day
    FROM record_values
), fields AS (
    SELECT origin, record, entity, source, entity_id, field_id,
        lower(field_type) AS declared, upper(name) AS title,
        bool_and(kind = 'string') AS all_strings,
        string_agg(value_text, ', ' ORDER BY value_no) AS joined,
        string_agg(day, ', ' ORDER BY value_no) AS days,
        first(kind IN ('number', 'boolean') ORDER BY value_no) AS is_number,
        first(value_text ORDER BY value_no) AS first_text,
        first(day ORDER BY value_no) AS first_day,
        first(regexp_replace(CAST(number AS VARCHAR), '\.?0*$', '') ORDER BY value_no) AS by_value,
        first(CAST(trunc(number) AS VARCHAR) ORDER BY value_no) AS cut
    FROM read JOIN field_catalog USING (source, entity, field_id)
    GROUP BY ALL
)
SELECT origin, record, entity, source, entity_id, field_id, nullif(CASE
    WHEN declared IN ('select', 'multiselect') AND all_strings THEN joined
    WHEN declared IN ('text', 'textarea') THEN first_text
    WHEN declared IN ('date', 'date_time') THEN first_day
    WHEN declared = 'numeric' AND is_number THEN cut
    WHEN declared = 'numeric' AND by_value IS NOT NULL THEN by_value
    WHEN declared = 'checkbox' THEN 'True'
    WHEN contains(title, 'ДАТА') THEN days
    WHEN contains(title, 'СУММА') THEN by_value
    WHEN regexp_matches(title, 'ТЕЛЕФОН|PHONE') THEN first_text
    WHEN is_number THEN cut
    ELSE joined END, '') AS cell
FROM fields
