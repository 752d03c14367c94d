-- uses: page_lists
WITH pages AS (
    SELECT source, crawl_id, page_no, count(*) AS requests, bool_or(http_status = 204) AS is_end,
        arg_max(len(listed), page_id) FILTER (listed IS NOT NULL) AS leads
    FROM page_lists GROUP BY ALL
), crawls AS (
    SELECT source, crawl_id, CAST(sum(requests) AS BIGINT) AS requests, count(leads) AS good_pages,
        CAST(coalesce(sum(leads), 0) AS BIGINT) AS leads, min(page_no) FILTER (is_end) AS end_page,
        max(page_no) AS last_page, coalesce(list(page_no) FILTER (leads IS NOT NULL), []) AS got
    FROM pages GROUP BY ALL
), gaps AS (
    SELECT *, [n FOR n IN range(1, coalesce(end_page, last_page + 1))
               IF NOT list_contains(got, n)] AS missing
    FROM crawls
)
SELECT source, crawl_id, requests, good_pages, leads, end_page, len(missing) AS missing_pages,
    CAST(missing[1] AS INT) AS first_missing, end_page IS NOT NULL AND len(missing) = 0 AS complete
FROM gaps
