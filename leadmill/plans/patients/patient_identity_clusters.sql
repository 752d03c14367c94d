-- uses: contact_phones
WITH RECURSIVE held AS (
    SELECT * FROM (
        SELECT source, id, phone AS token FROM contact_phones
        UNION
        SELECT source, id, lower(trim(json_extract_string(value_json, '$'), ' ')) AS token
        FROM contact_values
        WHERE field_code = 'EMAIL' AND json_type(value_json) = 'VARCHAR' AND contains(token, '@')
    )
    QUALIFY count(*) OVER (PARTITION BY token) <= 20
), reached AS (
    SELECT source, id, source AS other_source, id AS other_id FROM crm_contacts
    UNION
    SELECT r.source, r.id, b.source, b.id
    FROM reached r JOIN held a ON a.source = other_source AND a.id = other_id JOIN held b USING (token)
)
SELECT source, id, min(other_source) AS cluster_source,
    first(other_id ORDER BY other_source, other_id) AS cluster_id, count(*) AS cluster_size
FROM reached GROUP BY ALL
