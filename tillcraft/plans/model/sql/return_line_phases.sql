SELECT rl_line_id, (rl_quantity * rl_unit_price)::DECIMAL(22, 2) AS line_amount, rl_state = 'received' AS is_received,
       EXISTS (FROM sales_line WHERE sl_order_number = rr_order_number AND sl_item_sk = rl_item_sk) AS bought_here,
       EXISTS (FROM sales_order WHERE so_order_number = rr_order_number
               AND so_delivered_date < DATE '2026-01-05' - 30) AS is_late,
       rl_quantity * rl_unit_price < 15 AS small_value,
       ((SELECT inv_quantity_on_hand FROM inventory WHERE inv_item_sk = rl_item_sk AND inv_warehouse_sk = c_center_sk
         ORDER BY inv_date_sk DESC LIMIT 1) >= rl_quantity) IS TRUE AS in_stock
FROM return_request_line LEFT JOIN customer_dim ON c_customer_sk = rl_customer_sk
