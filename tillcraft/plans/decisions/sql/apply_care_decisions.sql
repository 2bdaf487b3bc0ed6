WITH workdays AS (SELECT d_date FROM date_dim WHERE isodow(d_date) <= 5 AND d_holiday IS DISTINCT FROM 'Y'),
returned AS (
    SELECT rl_customer_sk, sum(rl_quantity * rl_unit_price) AS returned FROM return_request_line
    WHERE rl_state <> 'rejected' AND rr_requested_date >= DATE '2025-01-05' GROUP BY ALL
),
bought AS (
    SELECT sl_customer_sk AS rl_customer_sk, sum(sl_ext_sales_price) AS bought FROM sales_line
    WHERE sl_sold_date >= DATE '2025-01-05' GROUP BY ALL
),
cases AS (
    SELECT rl_line_id, rr_requested_date
    FROM return_request_line JOIN sales_order ON so_order_number = rr_order_number AND so_customer_sk = rl_customer_sk
    LEFT JOIN returned USING (rl_customer_sk) LEFT JOIN bought USING (rl_customer_sk)
    WHERE rl_state = 'received' AND so_delivered_date >= DATE '2025-12-06'
      AND EXISTS (FROM sales_line WHERE sl_order_number = rr_order_number AND sl_item_sk = rl_item_sk)
      AND ((coalesce(returned, 0) - 0.40 * bought) * sign(bought) > 0) IS NOT TRUE
      AND rl_request_number IN (SELECT rl_request_number FROM return_request_line GROUP BY ALL
                                HAVING sum(rl_quantity * rl_unit_price) > 500)
),
replies AS (SELECT *, timezone('Europe/Prague', replied_at)::DATE AS day FROM task_reply WHERE task = 'care'),
decided AS (
    SELECT rl_line_id, reply_id, choice AS way, day,
           CASE WHEN choice IN ('exchange', 'refund_after_return') THEN 'inbound'
                WHEN choice = 'refund_no_return' THEN 'credit_note'
                WHEN choice = 'replacement_no_return' THEN 'replacement' END AS obligation,
           (SELECT min(d_date, 3)[3] FROM workdays WHERE d_date > rr_requested_date) AS task_due
    FROM cases LEFT JOIN replies ON line_id = rl_line_id AND day BETWEEN rr_requested_date AND DATE '2026-01-05'
         AND choice IN ('exchange', 'refund_after_return', 'refund_no_return', 'replacement_no_return')
    QUALIFY row_number() OVER (PARTITION BY rl_line_id ORDER BY replied_at, reply_id) = 1
)
SELECT rl_line_id,
       CASE WHEN way IS NULL THEN 'received' WHEN obligation = 'inbound' THEN 'awaiting_goods' ELSE 'settling' END AS state,
       reply_id, way, obligation,
       if(obligation = 'inbound', day + 14, (SELECT min(d_date, 5)[5] FROM workdays WHERE d_date > day)) AS obligation_due,
       task_due, coalesce(coalesce(day, DATE '2026-01-05') > task_due, false) AS overdue
FROM decided
