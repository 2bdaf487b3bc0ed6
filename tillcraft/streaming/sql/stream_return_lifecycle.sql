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
starts AS (SELECT event_key, min(event_time) AS started_at FROM valid WHERE kind = 'line_received' GROUP BY ALL),
lines AS (
    SELECT return_request_line.*, started_at, started_at + INTERVAL 720 HOUR AS deadline,
           rl_way IN ('exchange', 'refund_after_return') AS sends_back,
           if(rl_way IN ('refund_no_return', 'refund_after_return'), rp_paid_date, rs_shipped_date) AS settled_on
    FROM return_request_line JOIN starts ON event_key = rl_line_id
),
goods AS (
    SELECT rl_line_id, min(event_time) AS goods_at
    FROM lines JOIN valid ON event_key = rl_line_id AND kind = 'receipt_posted'
    WHERE sends_back AND event_time > started_at AND event_time <= deadline
      AND coalesce(list_sum([r.quantity FOR r IN receipts IF r.condition = 'ok' AND r.received_date <= day]), 0)
          >= rl_quantity
    GROUP BY ALL
),
settling AS (
    SELECT *, if(rl_way IN ('refund_no_return', 'replacement_no_return'), started_at, goods_at) AS settling_at
    FROM lines LEFT JOIN goods USING (rl_line_id)
),
closing AS (
    SELECT *, sends_back AND deadline < (SELECT max(event_time) FROM valid) AS timed_out,
           (SELECT min(event_time) FROM valid WHERE kind = 'settlement_posted' AND event_key = rl_line_id
              AND event_time > started_at AND event_time >= settling_at AND settled_on <= day) AS closed_at
    FROM settling
)
SELECT rl_line_id, started_at,
       CASE WHEN closed_at IS NOT NULL THEN 'closed' WHEN settling_at IS NOT NULL THEN 'settling'
            WHEN timed_out THEN 'not_returned' WHEN sends_back THEN 'awaiting_goods' ELSE 'undecided' END AS state,
       coalesce(closed_at, settling_at, if(timed_out, deadline, started_at)) AS changed_at
FROM closing
