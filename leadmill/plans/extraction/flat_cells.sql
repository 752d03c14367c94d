-- uses: base_records, record_slots, record_cells, catalog_column_names
-- Every filled cell of the flat records, and at least one row for each of their columns.
WITH slots AS (
    SELECT DISTINCT origin, source, slot, entity FROM record_slots
), named AS (
    SELECT * FROM record_cells JOIN catalog_column_names USING (source, entity, field_id)
)
SELECT origin, source, record,
    unnest(['id', 'name', 'price', 'responsible_user', 'created_at', 'created_by', 'updated_at',
        'updated_by', 'closed_at', 'tags', 'pipeline', 'status_id', 'etap_sdelki', 'klinika'
    ]) AS column_name,
    unnest([id::VARCHAR, name, regexp_replace(price::VARCHAR, '\.0$', ''), responsible_user,
        created_at::VARCHAR, created_by, updated_at::VARCHAR, updated_by, closed_at::VARCHAR, tags,
        pipeline, status_id::VARCHAR, etap_sdelki, klinika
    ]) AS cell
FROM base_records
UNION ALL
SELECT origin, source, record, column_name, cell FROM named WHERE entity = 'lead'
UNION ALL
SELECT origin, source, record, slot || unnest(['_id', '_name', '_responsible_user']),
    unnest([coalesce(party_id, 0)::VARCHAR, s.name, s.responsible_user])
FROM lead_records JOIN slots USING (origin, source)
LEFT JOIN record_slots s USING (origin, source, record, slot)
UNION ALL
SELECT s.origin, s.source, s.record, slot || '_' || column_name, cell
FROM record_slots s
JOIN named n ON n.source = s.source AND n.entity = s.entity AND n.entity_id = s.found_id
UNION ALL
SELECT origin, source, NULL, slot || '_' || column_name, NULL
FROM slots JOIN catalog_column_names USING (source, entity)
UNION ALL
SELECT 'docs', source, NULL, column_name, NULL FROM catalog_column_names WHERE entity = 'lead'
