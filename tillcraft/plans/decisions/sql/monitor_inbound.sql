WITH cases AS (SELECT *, DATE '2026-01-05' AS day, '{"line_id":' || rl_line_id || '}' AS key FROM return_request_line),
live AS (FROM run_ledger WHERE entry_type = 'obligation' AND state IN ('open', 'overdue', 'reopened')),
awaited AS (
    SELECT c.*,
           (SELECT min(written_at AT TIME ZONE 'UTC')::DATE FROM live
            WHERE live.subject = key AND live.kind = 'inbound') AS since,
           coalesce(list_sum([r.quantity FOR r IN receipts IF r.condition = 'ok']), 0)::BIGINT AS qty_ok,
           coalesce(list_sum([r.quantity FOR r IN receipts IF r.condition <> 'ok']), 0)::BIGINT AS qty_bad,
           EXISTS (FROM run_ledger WHERE entry_type = 'verdict' AND recipe = 'monitor_inbound' AND route = 'remind'
                   AND subject = key) AS reminded
    FROM cases c WHERE rl_state = 'awaiting_goods'
),
inbound AS (
    SELECT *, greatest(day - since, 0)::INT AS days_open,
           CASE WHEN qty_ok >= rl_quantity THEN 'complete' WHEN qty_bad > 0 OR qty_ok > 0 THEN 'damaged'
                WHEN days_open > 30 THEN 'expired' WHEN days_open > 14 AND NOT reminded THEN 'remind' END AS route
    FROM awaited WHERE since IS NOT NULL
)
SELECT rl_line_id, route, qty_ok, qty_bad, days_open FROM inbound WHERE route IS NOT NULL
