-- uses: contact_values
SELECT source, id, value_json, CASE WHEN length(digits) = 10 THEN '7' || digits
    WHEN digits LIKE '8%' THEN '7' || digits[2:] ELSE digits END AS phone
FROM (
    SELECT *, regexp_replace(json_extract_string(value_json, '$'), '[^0-9]', '', 'g') AS digits
    FROM contact_values
    WHERE field_code = 'PHONE' AND json_type(value_json) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
)
WHERE length(phone) = 11 AND phone LIKE '7%'
