WITH lines AS (
    SELECT *, least(rr_requested_date + 1, DATE '2026-01-05') AS decided,
           rl_reason IN ('damaged', 'did_not_arrive') AS faulty,
           sum(rl_quantity * rl_unit_price) OVER (PARTITION BY rl_request_number)::DECIMAL(22, 2) AS request_value
    FROM return_request_line
)
SELECT rl_line_id, decided, request_value, if(so_delivered_date < decided - 30, 'rejected', 'closed') AS state,
       CASE WHEN state = 'rejected' THEN NULL
            WHEN request_value > 500 THEN 'refund_after_return'
            WHEN faulty AND rl_quantity * rl_unit_price < 15 THEN 'refund_no_return'
            WHEN faulty THEN 'replacement_no_return'
            WHEN rl_requested_resolution = 'exchange' AND rl_requested_variant_sk IS NOT NULL THEN 'exchange'
            ELSE 'refund_after_return' END AS way
FROM lines JOIN sales_order ON so_order_number = rr_order_number
WHERE so_delivered_date IS NOT NULL AND rr_requested_date <= DATE '2026-01-05'
