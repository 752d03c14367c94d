-- uses: newest_leads, lead_pages_ingest
WITH incoming AS (
    SELECT * FROM lead_pages_ingest WHERE id <> 0 AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY updated_at DESC, page_id DESC, pos DESC) = 1
), changed AS (
    SELECT i.*, CASE WHEN s.updated_at IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM incoming i LEFT JOIN newest_leads s USING (source, id)
    WHERE s.updated_at IS NULL OR i.updated_at > s.updated_at
)
SELECT source, id, outcome, updated_at, name, price, responsible_user_id, status_id, field_count
FROM changed
UNION ALL
SELECT source, id, 'kept', updated_at, name, coalesce(price, 0), responsible_user_id, status_id,
    CAST(coalesce(len(custom_fields_values), 0) AS INT)
FROM newest_leads ANTI JOIN changed USING (source, id)
