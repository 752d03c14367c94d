-- uses: lead_versions
WITH stays AS (
    SELECT source, id, updated_at, coalesce(pipeline_id, 0) AS funnel, coalesce(status_id, 0) AS status
    FROM lead_versions
    QUALIFY [funnel, status] IS DISTINCT FROM
        lag([funnel, status]) OVER (PARTITION BY source, id ORDER BY updated_at)
)
SELECT source, id, funnel AS from_funnel, status AS from_status,
    lead(funnel) OVER in_order AS to_funnel, lead(status) OVER in_order AS to_status,
    lead(updated_at) OVER in_order - updated_at AS duration
FROM stays
WINDOW in_order AS (PARTITION BY source, id ORDER BY updated_at)
QUALIFY duration IS NOT NULL
