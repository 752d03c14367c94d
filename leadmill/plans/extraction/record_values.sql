-- uses: lead_records, current_parties
WITH holders AS (
    SELECT origin, record, 'lead' AS entity, source, id, custom_fields_values FROM lead_records
    UNION ALL
    SELECT 'docs', CAST(id AS VARCHAR), entity, source, id, custom_fields_values FROM current_parties
), entries AS (
    SELECT * EXCLUDE (custom_fields_values), unnest(custom_fields_values) AS entry,
        generate_subscripts(custom_fields_values, 1) AS entry_place
    FROM holders
), given AS (
    SELECT * EXCLUDE (entry), entry.field_id, unnest(entry.vals) AS v,
        generate_subscripts(entry.vals, 1) AS value_place,
        regexp_matches(upper(concat(entry.field_name, ' ', entry.field_code)), 'PHONE|ТЕЛЕФОН') AS phone
    FROM entries
), kept AS (
    SELECT *, CASE json_type(v.value_json) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'other' WHEN 'ARRAY' THEN 'other' ELSE 'number' END AS given_kind
    FROM given SEMI JOIN field_catalog USING (source, entity, field_id)
    WHERE v.value_json NOT IN ('null', '""', 'false', '[]', '{}')
        AND TRY_CAST(v.value_json AS DOUBLE) IS DISTINCT FROM 0
)
SELECT origin, record, entity, source, id AS entity_id, field_id,
    CAST(row_number() OVER (
        PARTITION BY origin, record, entity, source, field_id ORDER BY entry_place, value_place
    ) - 1 AS INT) AS value_no,
    CASE WHEN phone AND v.enum_id <> 0 THEN 'string' ELSE given_kind END AS kind,
    CASE WHEN phone AND given_kind = 'string'
             THEN regexp_replace(json_extract_string(v.value_json, '$'), '\P{Nd}', '', 'g')
         WHEN phone AND v.enum_id <> 0 THEN ''
         WHEN given_kind = 'string' THEN json_extract_string(v.value_json, '$')
         WHEN given_kind = 'boolean' THEN 'True'
         ELSE v.value_json END AS value_text
FROM kept
