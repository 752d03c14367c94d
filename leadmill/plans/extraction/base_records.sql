-- uses: lead_records
SELECT
    origin, record, l.source, l.id, l.name, coalesce(price, 0) AS price,
    holder.name AS responsible_user, days[1] AS created_at, creator.name AS created_by,
    days[2] AS updated_at, updater.name AS updated_by, days[3] AS closed_at,
    nullif(array_to_string([coalesce(t.name, '') FOR t IN tags], ', '), '') AS tags,
    CASE WHEN l.pipeline_id = 0 THEN NULL
         WHEN f.id IS NULL THEN CAST(l.pipeline_id AS VARCHAR) ELSE f.name END AS pipeline,
    status_id, s.name AS etap_sdelki, 'МСК' AS klinika
FROM (
    SELECT *, [CASE WHEN e < 0 THEN DATE '2011-11-11'
                    WHEN e BETWEEN 1 AND 253402289999
                    THEN DATE '1970-01-01' + CAST((e + 10800) // 86400 AS INT) END
               FOR e IN [created_at, updated_at, closed_at]] AS days
    FROM lead_records
) l
LEFT JOIN crm_users holder ON holder.source = l.source AND holder.id = nullif(responsible_user_id, 0)
LEFT JOIN crm_users creator ON creator.source = l.source AND creator.id = nullif(l.created_by, 0)
LEFT JOIN crm_users updater ON updater.source = l.source AND updater.id = nullif(l.updated_by, 0)
LEFT JOIN crm_funnels f ON f.source = l.source AND f.id = l.pipeline_id
LEFT JOIN crm_stages s
    ON s.source = l.source AND s.pipeline_id = nullif(l.pipeline_id, 0) AND s.id = nullif(status_id, 0)
