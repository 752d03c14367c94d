-- uses: distinct_leads
WITH gaps AS (
    SELECT source, id, contacts_0_id AS contact_id, created_at, responsible_user,
        created_at - lag(created_at) OVER (PARTITION BY source, contact_id ORDER BY created_at, id) AS gap
    FROM distinct_leads WHERE contacts_0_id <> 0 AND created_at IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY source, contact_id ORDER BY created_at, id) AS nth
    FROM gaps
)
SELECT source, id, contact_id, first_value(id) OVER burst AS first_id,
    (created_at - first_value(created_at) OVER burst)::INT AS days_after, count(*) OVER burst AS burst_size,
    responsible_user IS DISTINCT FROM first_value(responsible_user) OVER burst AS other_manager
FROM bursts
WINDOW burst AS (PARTITION BY source, contact_id, nth ORDER BY created_at, id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY id <> first_id
