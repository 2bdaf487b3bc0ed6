SELECT so_order_number, so_customer_sk, row_number() OVER newest_first AS position,
       sum(so_value) OVER newest_first::DECIMAL(22, 2) AS running_value
FROM sales_order
WHERE so_state = 'released' AND so_delivered_date IS NOT NULL
WINDOW newest_first AS (PARTITION BY so_customer_sk ORDER BY so_delivered_date DESC, so_order_number)
QUALIFY 2 * (running_value - so_value) < sum(so_value) OVER (PARTITION BY so_customer_sk)
