WITH RECURSIVE parsed AS (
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
workdays AS (SELECT d_date FROM date_dim WHERE isodow(d_date) <= 5 AND d_holiday IS DISTINCT FROM 'Y'),
second_days AS (
    SELECT day, min(d_date, 2)[2] AS due_day
    FROM (SELECT DISTINCT day FROM valid) JOIN workdays ON d_date > day GROUP BY day
),
turns AS MATERIALIZED (
    SELECT event_key AS order_number, event_time, kind = 'approval_requested' AS asks,
           (due_day + (event_time AT TIME ZONE 'Europe/Prague')::TIME) AT TIME ZONE 'Europe/Prague' AS deadline,
           row_number() OVER (PARTITION BY event_key ORDER BY event_time, kind DESC) AS n
    FROM valid LEFT JOIN second_days USING (day) WHERE kind IN ('approval_requested', 'approval_answered')
),
-- Each order's events one by one, with the confirmation that is open after each and the one that it answers.
walk(order_number, n, open_since, open_until, answers, event_time) AS (
    SELECT DISTINCT order_number, 0::BIGINT, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ
    FROM turns
    UNION ALL
    SELECT order_number, n,
           CASE WHEN asks THEN if(is_open, open_since, event_time) END,
           CASE WHEN asks THEN if(is_open, open_until, deadline) END,
           CASE WHEN NOT asks AND is_open THEN open_since END, event_time
    FROM (SELECT t.*, open_since, open_until,
                 open_since IS NOT NULL AND (t.event_time > open_until) IS NOT TRUE AS is_open
          FROM walk w JOIN turns t ON t.order_number = w.order_number AND t.n = w.n + 1)
)
SELECT opened.order_number, opened.open_since AS requested_at, opened.open_until AS due_at,
       answer.event_time AS answered_at,
       CASE WHEN answer.event_time IS NOT NULL THEN 'answered'
            WHEN opened.open_until < (SELECT max(event_time) FROM valid) THEN 'hold' ELSE 'pending' END AS outcome
FROM (SELECT DISTINCT order_number, open_since, open_until FROM walk WHERE open_since IS NOT NULL) opened
LEFT JOIN walk answer ON answer.order_number = opened.order_number AND answer.answers = opened.open_since
