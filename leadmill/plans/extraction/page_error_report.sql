-- uses: page_leads
SELECT * FROM (
    SELECT page_id, -1 AS pos,
        CASE WHEN http_status NOT IN (200, 204) THEN 'http_error'
             WHEN http_status = 200 AND document IS NULL THEN 'bad_json'
             WHEN http_status = 200 AND listed IS NULL THEN 'no_envelope' END AS problem,
        source, CAST(NULL AS BIGINT) AS lead_id
    FROM page_lists
    UNION ALL
    SELECT page_id, pos, 'not_object', source, NULL
    FROM page_elements WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT page_id, pos, unnest([
        CASE WHEN id IS NULL THEN 'no_id' END,
        CASE WHEN price IS NULL AND json_type(element, '$.price') <> 'NULL' THEN 'bad_price' END,
        CASE WHEN created_at IS NULL AND json_type(element, '$.created_at') <> 'NULL'
               OR updated_at IS NULL AND json_type(element, '$.updated_at') <> 'NULL'
               OR closed_at IS NULL AND json_type(element, '$.closed_at') <> 'NULL'
             THEN 'bad_time' END,
        CASE WHEN json_type(element, '$.custom_fields_values') NOT IN ('NULL', 'ARRAY')
             THEN 'bad_fields' END
    ]), source, id
    FROM page_leads
)
WHERE problem IS NOT NULL
