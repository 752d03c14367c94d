-- uses: current_parties
SELECT source, id, entry.field_code, unnest(entry.vals).value_json AS value_json,
    [place, generate_subscripts(entry.vals, 1)] AS position
FROM (
    SELECT source, id, unnest(custom_fields_values) AS entry,
        generate_subscripts(custom_fields_values, 1) AS place
    FROM current_parties WHERE entity = 'contact'
)
