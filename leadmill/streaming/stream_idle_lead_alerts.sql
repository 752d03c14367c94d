-- uses: lead_versions
SELECT source, id, updated_at AS idle_since, responsible_user_id, status_id,
    lead(updated_at) OVER (PARTITION BY source, id ORDER BY updated_at) AS resumed_at
FROM lead_versions
QUALIFY coalesce(closed_at, 0) = 0 AND coalesce(resumed_at, max(updated_at) OVER ()) - updated_at > 604800
