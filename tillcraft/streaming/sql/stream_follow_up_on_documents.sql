WITH parsed AS (
    SELECT *,
           CASE WHEN kind IN ('order_placed', 'approval_requested', 'approval_answered') THEN 'order_number'
                WHEN kind IN ('line_received', 'receipt_posted', 'settlement_posted') THEN 'line_id' END AS field,
           CASE WHEN event_at SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d(:[0-5]\d)?'
                THEN TRY_CAST(event_at AS TIMESTAMPTZ) END AS event_time,
           TRY_CAST(regexp_extract(payload, '^\s*\{\s*"(\w+)"\s*:\s*(-?(0|[1-9]\d*))\s*\}\s*$', 2) AS BIGINT) AS number,
           CASE WHEN contains(payload, '"' || field || '"') THEN number END AS event_key
    FROM event_feed
),
valid AS (
    SELECT DISTINCT kind, event_key, event_time, (event_time AT TIME ZONE 'Europe/Prague')::DATE AS day
    FROM parsed WHERE event_key IS NOT NULL AND event_time IS NOT NULL
),
cases AS (
    SELECT *, '{"line_id":' || rl_line_id || '}' AS key FROM return_request_line JOIN valid ON event_key = rl_line_id
),
live AS (FROM run_ledger WHERE entry_type = 'obligation' AND state IN ('open', 'overdue', 'reopened')),
awaited AS (
    SELECT c.*,
           (SELECT min(written_at AT TIME ZONE 'UTC')::DATE FROM live
            WHERE live.subject = key AND live.kind = 'inbound') AS since,
           coalesce(list_sum([r.quantity FOR r IN receipts IF r.condition = 'ok']), 0)::BIGINT AS qty_ok,
           coalesce(list_sum([r.quantity FOR r IN receipts IF r.condition <> 'ok']), 0)::BIGINT AS qty_bad,
           EXISTS (FROM run_ledger WHERE entry_type = 'verdict' AND recipe = 'monitor_inbound' AND route = 'remind'
                   AND subject = key) AS reminded
    FROM cases c WHERE rl_state = 'awaiting_goods' AND c.kind = 'receipt_posted'
),
inbound AS (
    SELECT *, greatest(day - since, 0)::INT AS days_open,
           CASE WHEN qty_ok >= rl_quantity THEN 'complete' WHEN qty_bad > 0 OR qty_ok > 0 THEN 'damaged'
                WHEN days_open > 30 THEN 'expired' WHEN days_open > 14 AND NOT reminded THEN 'remind' END AS route
    FROM awaited WHERE since IS NOT NULL
),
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
    WHERE rl_state IN ('settling', 'goods_received') AND c.kind = 'settlement_posted'
)
SELECT 'monitor_inbound' AS recipe, rl_line_id, event_time, route, days_open AS days
FROM inbound WHERE route IS NOT NULL
UNION ALL
SELECT 'settle', rl_line_id, event_time, route, max_late FROM settlement WHERE route IS NOT NULL
