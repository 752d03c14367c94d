-- uses: distinct_leads
WITH leads AS (
    SELECT responsible_user, created_at, closed_at FROM distinct_leads
    WHERE responsible_user IS NOT NULL AND created_at <= DATE '2024-01-15'
        AND coalesce(closed_at >= created_at, true)
), days AS (
    SELECT responsible_user,
        unnest(generate_series(min(created_at), DATE '2024-01-15', INTERVAL 1 DAY))::DATE AS backlog_day
    FROM leads GROUP BY responsible_user
)
SELECT responsible_user, backlog_day, count(*) FILTER (created_at = backlog_day) AS opened,
    count(*) FILTER (closed_at = backlog_day) AS closed,
    count(*) FILTER (created_at <= backlog_day AND coalesce(closed_at > backlog_day, true)) AS open_leads
FROM days JOIN leads USING (responsible_user)
GROUP BY ALL
