WITH workdays AS (SELECT d_date FROM date_dim WHERE isodow(d_date) <= 5 AND d_holiday IS DISTINCT FROM 'Y'),
verdicts AS (
    SELECT run_id, subject, route, min(as_of AT TIME ZONE 'UTC')::DATE AS day FROM run_ledger
    WHERE entry_type = 'verdict' AND recipe = 'decide_return' AND subject IS NOT NULL GROUP BY ALL
),
upcoming AS (
    SELECT day, min(d_date, 5) AS next_five
    FROM (SELECT DISTINCT day FROM verdicts) JOIN workdays ON d_date > day GROUP BY day
),
wiring(routes, action, argument, approver, days, working_days) AS (
    VALUES (['reject_not_ours', 'reject_late', 'reject_abuse'], 'set_state', 'rejected', NULL, NULL, NULL),
           (['reject_not_ours', 'reject_late', 'reject_abuse'], 'notify_customer', 'return-rejected', NULL, NULL, NULL),
           (['to_customer_care'], 'decide_way', 'settling', 'customer_care', NULL, 3),
           (['refund_no_return', 'replacement_no_return'], 'set_state', 'settling', NULL, NULL, NULL),
           (['refund_no_return'], 'expect', 'credit_note', NULL, NULL, 5),
           (['replacement_no_return'], 'expect', 'replacement', NULL, NULL, 5),
           (['exchange', 'refund_after_return'], 'set_state', 'awaiting_goods', NULL, NULL, NULL),
           (['exchange', 'refund_after_return'], 'notify_customer', 'return-instructions', NULL, NULL, NULL),
           (['exchange', 'refund_after_return'], 'expect', 'inbound', NULL, 14, NULL)
)
SELECT run_id, subject, route, action, argument, approver, coalesce(day + days, next_five[working_days]) AS due
FROM verdicts LEFT JOIN upcoming USING (day) JOIN wiring ON list_contains(routes, route)
