-- uses: manager_scorecard
SELECT DATE '2024-01-15' AS report_date, clinic, manager, chat_id, concat_ws(chr(10),
    '<b>' || replace(replace(replace(manager, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || ' (15.01.2024)</b>',
    '<i>Принял первичек:</i> ' || primary_leads,
    '<i>Продаж с первичек:</i> ' || primary_sales,
    '<i>Конверсия с первички:</i> ' || round(primary_conversion::DECIMAL(28, 8), 1) || '%',
    '<i>Выручка с первички:</i> ' || printed[1] || ' ₽',
    '<i>Принял вторичек:</i> ' || repeat_leads,
    '<i>Продаж со вторичек:</i> ' || repeat_sales,
    '<i>Выручка со вторички:</i> ' || printed[2] || ' ₽',
    '<i>Выручка с прочих доплат:</i> ' || printed[3] || ' ₽',
    '<i>Выручка за месяц:</i> ' || printed[4] || ' ₽',
    '<i>План на месяц:</i> ' || printed[5] || ' ₽',
    '<i>RunRate:</i> ' || printed[6] || ' %') AS message
FROM (
    SELECT *, [coalesce(round(figure::DECIMAL(38, 11), 2)::VARCHAR, '-') FOR figure IN
        [primary_revenue, repeat_revenue, other_payments, month_revenue, monthly_plan, attainment]
    ] AS printed
    FROM manager_scorecard
)
