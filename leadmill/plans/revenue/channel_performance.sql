-- uses: lead_revenues
SELECT source, channel, lower(coalesce(nullif(trim(lead_utm_campaign, ' '), ''), 'none')) AS campaign,
    count(*) AS leads, count(lead_data_1oj_konsultatsii) AS consulted,
    count(*) FILTER (has_paid) AS paying_leads, sum(lead_revenue)::DOUBLE AS revenue,
    paying_leads / leads * 100 AS conversion
FROM lead_revenues GROUP BY source, channel, campaign
