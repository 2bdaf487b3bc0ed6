WITH workdays AS (SELECT d_date FROM date_dim WHERE isodow(d_date) <= 5 AND d_holiday IS DISTINCT FROM 'Y'),
taken AS (
    SELECT subject, list(DISTINCT route) AS routes FROM run_ledger
    WHERE entry_type = 'verdict' AND recipe IN ('monitor_inbound', 'settle') AND subject IS NOT NULL GROUP BY subject
),
existing AS (
    SELECT DISTINCT entry_id, subject, kind, due, state,
           CASE WHEN (state IN ('open', 'overdue', 'reopened')) IS NOT TRUE THEN NULL
                WHEN list_contains(routes, CASE kind WHEN 'inbound' THEN 'complete'
                                                     WHEN 'credit_note' THEN 'credit_note_issued'
                                                     WHEN 'payment' THEN 'money_received'
                                                     WHEN 'replacement' THEN 'goods_shipped' END) THEN 'fulfilled'
                WHEN kind = 'inbound' AND list_contains(routes, 'expired') THEN 'cancelled' END AS ending
    FROM run_ledger LEFT JOIN taken USING (subject) WHERE entry_type = 'obligation'
),
expected(subject, kind) AS (
    SELECT subject, 'payment' FROM taken WHERE list_contains(routes, 'credit_note_issued')
    UNION
    SELECT subject, if(rl_way = 'exchange', 'replacement', 'credit_note')
    FROM taken JOIN return_request_line ON subject = '{"line_id":' || rl_line_id || '}'
    WHERE list_contains(routes, 'complete') AND rl_way IN ('exchange', 'refund_after_return')
)
SELECT entry_id, subject, kind, due, coalesce(ending, state) AS state, if(ending IS NULL, 'kept', 'ended') AS change
FROM existing
UNION ALL
SELECT NULL, subject, kind, (FROM workdays WHERE d_date > DATE '2026-01-05' ORDER BY 1 LIMIT 1 OFFSET 4),
       if(kind = 'payment' AND list_contains(routes, 'money_received'), 'fulfilled', 'open'), 'opened'
FROM expected JOIN taken USING (subject) ANTI JOIN existing USING (subject, kind)
