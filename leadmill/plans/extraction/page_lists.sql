SELECT *, CASE WHEN json_type(document, '$._embedded.leads') = 'ARRAY'
               THEN json_extract(document, '$._embedded.leads[*]') END AS listed
FROM (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
    FROM lead_pages
)
