-- uses: newest_leads
WITH entries AS (
    SELECT source, id, created_at, responsible_user_id, unnest(custom_fields_values) AS entry,
        generate_subscripts(custom_fields_values, 1) AS place
    FROM newest_leads WHERE created_at > 0
), leads AS (
    SELECT e.source, e.id, created_at, u.name AS responsible_user,
        first(json_extract_string(entry.vals[1].value_json, '$') ORDER BY place) AS segment
    FROM entries e
    JOIN field_catalog c ON c.source = e.source AND c.entity = 'lead' AND c.field_id = entry.field_id
    JOIN crm_users u ON u.source = e.source AND u.id = nullif(responsible_user_id, 0)
    WHERE c.name = 'Первичка/Вторичка' AND len(entry.vals) > 0
    GROUP BY ALL
)
SELECT DATE '1970-01-01' + ((created_at + 10800) // 86400)::INT AS created_on, responsible_user, segment,
    count(*) AS leads_count
FROM leads
WHERE segment IN ('Первичка', 'Вторичка') AND responsible_user IN (SELECT manager FROM roster)
GROUP BY ALL
