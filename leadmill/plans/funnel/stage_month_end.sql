-- uses: lead_versions
WITH dated AS (
    SELECT source, id, updated_at, pipeline_id, status_id, price,
        date_trunc('month', epoch_ms((updated_at + 10800) * 1000))::DATE AS edited
    FROM lead_versions
), months AS (
    SELECT unnest(generate_series(min(edited), max(edited), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated
), standing AS (
    SELECT * FROM months JOIN dated ON edited <= month_start
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY month_start, source, id)
)
SELECT month_start, source, coalesce(pipeline_id, 0) AS pipeline_id, coalesce(status_id, 0) AS status_id,
    count(*) AS leads, count(*) FILTER (edited = month_start) AS changed_leads,
    sum(coalesce(price, 0)) AS total_price
FROM standing GROUP BY ALL
