-- uses: page_leads
SELECT
    page_id, CAST(pos AS INT) AS pos, source, coalesce(id, 0) AS id, name,
    coalesce(price, 0) AS price, responsible_user_id, created_at, updated_at, closed_at,
    pipeline_id, status_id,
    coalesce(array_to_string([coalesce(t.name, '') FOR t IN tags], ', '), '') AS tags,
    coalesce(array_to_string([coalesce(c.id, 0) FOR c IN contacts], ','), '') AS contact_ids,
    coalesce(array_to_string([coalesce(c.id, 0) FOR c IN companies], ','), '') AS company_ids,
    CAST(len(custom_fields_values) AS INT) AS field_count
FROM page_leads
