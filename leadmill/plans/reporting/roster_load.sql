SELECT clinic, manager, chat_id, monthly_plan, entries, chat_conflict,
    (SELECT count(*) FROM crm_users WHERE name = manager) AS matching_users
FROM (
    SELECT clinic, manager, last(monthly_plan ORDER BY line_no) AS monthly_plan, count(*) AS entries
    FROM roster GROUP BY ALL
) JOIN (
    SELECT clinic, first(chat_id ORDER BY line_no) AS chat_id, count(DISTINCT chat_id) > 1 AS chat_conflict
    FROM roster GROUP BY ALL
) USING (clinic)
