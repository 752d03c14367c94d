-- uses: custom_values_long
SELECT kind, value_text, count(*) AS occurrences,
    coalesce(CASE
        WHEN kind = 'number' THEN regexp_replace(value_text::DECIMAL(38, 12)::VARCHAR, '\.?0*$', '')
        WHEN regexp_full_match(value_text,
            '\d{4}([-/]\d\d[-/]|\.\d\d\.)\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
        THEN TRY_CAST(translate(value_text[:10], './', '--') AS DATE)::VARCHAR
    END, value_text) AS cleaned,
    CASE WHEN kind = 'number' THEN TRY_CAST(trunc(value_text::DECIMAL(38, 12)) AS BIGINT) END AS truncated
FROM custom_values_long
WHERE kind IN ('string', 'number')
GROUP BY kind, value_text
