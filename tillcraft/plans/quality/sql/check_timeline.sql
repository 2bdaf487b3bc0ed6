WITH parsed AS (
    SELECT *,
           CASE WHEN kind IN ('order_placed', 'approval_requested', 'approval_answered') THEN 'order_number'
                WHEN kind IN ('line_received', 'receipt_posted', 'settlement_posted') THEN 'line_id' END AS field,
           CASE WHEN event_at SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d(:[0-5]\d)?'
                THEN TRY_CAST(event_at AS TIMESTAMPTZ) END AS event_time,
           TRY_CAST(regexp_extract(payload, '^\s*\{\s*"(\w+)"\s*:\s*(-?(0|[1-9]\d*))\s*\}\s*$', 2) AS BIGINT) AS number,
           CASE WHEN contains(payload, '"' || field || '"') THEN number END AS event_key
    FROM event_feed
)
SELECT feed_id, seq, 'repeated' AS problem FROM parsed GROUP BY ALL HAVING count(*) > 1
UNION
SELECT feed_id, seq, 'gap' FROM parsed e
WHERE seq <> 1 AND NOT EXISTS (FROM parsed p WHERE p.feed_id = e.feed_id AND p.seq = e.seq - 1)
UNION
SELECT e.feed_id, e.seq, 'backwards'
FROM parsed e JOIN parsed p ON p.feed_id = e.feed_id AND p.seq = e.seq - 1 AND e.event_time < p.event_time
UNION SELECT feed_id, seq, 'bad_time' FROM parsed WHERE event_time IS NULL
UNION SELECT feed_id, seq, 'unknown_kind' FROM parsed WHERE field IS NULL
UNION SELECT feed_id, seq, 'bad_payload' FROM parsed WHERE field IS NOT NULL AND event_key IS NULL
UNION
SELECT feed_id, seq, 'unknown_key' FROM parsed
WHERE event_key IS NOT NULL
  AND NOT EXISTS (FROM sales_order WHERE field = 'order_number' AND so_order_number = event_key)
  AND NOT EXISTS (FROM return_request_line WHERE field = 'line_id' AND rl_line_id = event_key)
