WITH cases AS (SELECT *, DATE '2026-01-05' AS day, '{"line_id":' || rl_line_id || '}' AS key FROM return_request_line),
live AS (FROM run_ledger WHERE entry_type = 'obligation' AND state IN ('open', 'overdue', 'reopened')),
workdays AS (SELECT d_date FROM date_dim WHERE isodow(d_date) <= 5 AND d_holiday IS DISTINCT FROM 'Y'),
lateness AS (
    SELECT rl_line_id, day, live.kind,
           if(due IS NULL, NULL, (SELECT count(*) FROM workdays WHERE d_date > due AND d_date <= day)) AS late
    FROM cases JOIN live ON subject = key
    WHERE rl_state IN ('settling', 'goods_received') AND live.kind IN ('credit_note', 'payment', 'replacement')
),
owed AS (SELECT rl_line_id, day, list(kind) AS kinds, max(late)::INT AS max_late FROM lateness GROUP BY ALL),
settlement AS (
    SELECT *, rl_way IN ('refund_no_return', 'refund_after_return') AS money,
           rl_way IN ('replacement_no_return', 'exchange') AS goods,
           unnest([
               if(cn_credit_note_id IS NOT NULL AND list_contains(kinds, 'credit_note'), 'credit_note_issued', NULL),
               if(rp_payment_id IS NOT NULL AND list_contains(kinds, 'payment'), 'money_received', NULL),
               if(rs_shipment_id IS NOT NULL AND list_contains(kinds, 'replacement'), 'goods_shipped', NULL),
               if(money AND rp_payment_id IS NULL AND max_late > 0, 'money_overdue', NULL),
               if(goods AND rs_shipment_id IS NULL AND max_late > 0, 'goods_overdue', NULL),
               if(money AND rp_payment_id IS NOT NULL OR goods AND rs_shipment_id IS NOT NULL, 'closed', NULL)
           ]) AS route
    FROM cases c LEFT JOIN owed USING (rl_line_id, day)
    WHERE rl_state IN ('settling', 'goods_received')
)
SELECT rl_line_id, route, max_late FROM settlement WHERE route IS NOT NULL
