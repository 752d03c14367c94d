-- uses: distinct_leads
SELECT source, reached, lead_prichina_zakrytija_op AS reason, count(*) AS leads,
    count(*) / sum(count(*)) OVER (PARTITION BY source, reached) AS share,
    sum(coalesce(price, 0)) AS lost_price,
    avg(closed_at - created_at) FILTER (closed_at >= created_at) AS mean_days_open
FROM (
    SELECT *, CASE WHEN lead_data_1oj_konsultatsii IS NOT NULL THEN 'consulted'
        WHEN lead_data_zapis IS NOT NULL THEN 'booked' ELSE 'inquiry' END AS reached
    FROM distinct_leads WHERE status_id = 901
)
GROUP BY source, reached, reason
