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
SELECT DISTINCT kind, event_key, event_time FROM parsed WHERE event_key IS NOT NULL AND event_time IS NOT NULL
