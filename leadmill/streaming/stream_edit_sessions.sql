WITH edits AS (
    SELECT *, updated_at - lag(updated_at) OVER (PARTITION BY source, user_id ORDER BY updated_at) AS gap
    FROM (SELECT DISTINCT source, id, updated_at, updated_by AS user_id FROM lead_docs WHERE updated_by <> 0)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY source, user_id ORDER BY updated_at) AS nth
    FROM edits
)
SELECT source, user_id, min(updated_at) AS started_at, max(updated_at) AS ended_at, count(*) AS edits,
    count(DISTINCT id) AS leads
FROM numbered GROUP BY source, user_id, nth
