-- uses: custom_values_long
WITH holders AS (
    SELECT source, entity, count(*) AS holders FROM current_parties GROUP BY ALL
    UNION ALL
    SELECT source, 'lead', count(*) FROM newest_leads GROUP BY ALL
), usage AS (
    SELECT source, entity, field_id, count(DISTINCT entity_id) AS users, count(*) AS given,
        count(DISTINCT value_text) AS different, max(length(value_text)) AS longest,
        first(value_text ORDER BY times DESC, value_text) AS top_value, max(times) AS top_times
    FROM (
        SELECT *, count(*) OVER (PARTITION BY source, entity, field_id, value_text) AS times
        FROM custom_values_long
    )
    GROUP BY ALL
)
SELECT source, entity, field_id, coalesce(holders, 0) AS entities, coalesce(users, 0) AS used_by,
    used_by / holders AS fill_rate, coalesce(given, 0) AS value_count,
    coalesce(different, 0) AS distinct_values, top_value, coalesce(top_times, 0) AS top_count,
    CAST(longest AS INT) AS max_length
FROM field_catalog LEFT JOIN holders h USING (source, entity) LEFT JOIN usage USING (source, entity, field_id)
