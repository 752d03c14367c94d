SELECT DISTINCT ON (source, id) *, count(*) OVER (PARTITION BY source, id) AS copies,
    lower(coalesce(nullif(trim(lead_utm_source, ' '), ''), nullif(trim(lead_utm_source__2, ' '), ''), 'none'))
        AS channel
FROM wide_leads
