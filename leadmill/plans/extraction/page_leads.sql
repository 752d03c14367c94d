-- uses: page_elements
SELECT
    page_id, pos, source, element, integers[1] AS id, integers[2] AS responsible_user_id,
    integers[3] AS created_at, integers[4] AS created_by, integers[5] AS updated_at,
    integers[6] AS updated_by, integers[7] AS closed_at, integers[8] AS pipeline_id,
    integers[9] AS status_id,
    CASE WHEN json_type(element, '$.name') = 'VARCHAR' THEN element ->> 'name' END AS name,
    TRY_CAST(CAST(element -> 'price' AS VARCHAR) AS DOUBLE) AS price,
    [{'name': t ->> 'name'} FOR t IN json_extract(element, '$._embedded.tags[*]')] AS tags,
    links[1] AS contacts, links[2] AS companies,
    [{
        'field_id': TRY_CAST(f ->> 'field_id' AS BIGINT),
        'field_name': f ->> 'field_name',
        'field_code': f ->> 'field_code',
        'vals': [{
            'value_json': CAST(json_extract(v, '$.value') AS VARCHAR),
            'enum_id': TRY_CAST(v ->> 'enum_id' AS BIGINT)
        } FOR v IN json_extract(f, '$.values[*]')]
    } FOR f IN json_extract(element, '$.custom_fields_values[*]')] AS custom_fields_values
FROM (
    SELECT *,
        [TRY_CAST(regexp_extract(CAST(member AS VARCHAR), '^-?[0-9]+$') AS BIGINT)
         FOR member IN json_extract(element, [
             '$.id', '$.responsible_user_id', '$.created_at', '$.created_by', '$.updated_at',
             '$.updated_by', '$.closed_at', '$.pipeline_id', '$.status_id'])] AS integers,
        [[{'id': TRY_CAST(CAST(json_extract(link, '$.id') AS VARCHAR) AS BIGINT)}
          FOR link IN json_extract(listing, '$[*]')]
         FOR listing IN json_extract(element, ['$._embedded.contacts', '$._embedded.companies'])
        ] AS links
    FROM page_elements
    WHERE json_type(element) = 'OBJECT'
)
