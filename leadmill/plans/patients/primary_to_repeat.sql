-- uses: distinct_leads
WITH waits AS (
    SELECT source, created_at, (
        SELECT min(r.created_at) FROM distinct_leads r
        WHERE r.source = p.source AND r.contacts_0_id = p.contacts_0_id
            AND r.lead_pervichkavtorichka = 'Вторичка' AND r.created_at > p.created_at
    ) - created_at AS wait
    FROM distinct_leads p
    WHERE lead_pervichkavtorichka = 'Первичка' AND contacts_0_id <> 0 AND created_at IS NOT NULL
)
SELECT source, date_trunc('month', created_at)::DATE AS month_start, count(*) AS primary_leads,
    count(*) FILTER (wait <= 30) AS returned_30, count(*) FILTER (wait <= 90) AS returned_90,
    count(*) FILTER (wait <= 180) AS returned_180, avg(wait) FILTER (wait <= 180) AS mean_wait
FROM waits GROUP BY ALL
