WITH agreed AS (SELECT c_customer_sk, unnest(agreed_prices, recursive := true) FROM customer_dim),
listed AS (SELECT i_item_sk, unnest(list_prices, recursive := true) FROM item_dim),
dated AS (SELECT * FROM inventory JOIN date_dim ON d_date_sk = inv_date_sk),
lines AS (
    SELECT sales_line.*, coalesce(dated.inv_quantity_on_hand, 0) AS on_hand_when_sold,
           coalesce((SELECT i.inv_quantity_on_hand FROM inventory i
                     WHERE i.inv_item_sk = sl_item_sk AND i.inv_warehouse_sk = sl_warehouse_sk
                     ORDER BY i.inv_date_sk DESC LIMIT 1), 0) AS on_hand,
           EXISTS (FROM master_data WHERE kind = 'outage' AND parent_sk = sl_warehouse_sk
                   AND DATE '2026-01-05' BETWEEN valid_from AND coalesce(valid_to, 'infinity')) AS outage,
           coalesce((SELECT max(price) FROM agreed WHERE c_customer_sk = so_customer_sk AND item_sk = sl_item_sk
                     AND so_placed_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')),
                    (SELECT max(price) FROM listed WHERE i_item_sk = sl_item_sk AND channel = so_channel
                     AND so_placed_date BETWEEN valid_from AND coalesce(valid_to, 'infinity'))) AS applicable_price
    FROM sales_line LEFT JOIN sales_order ON so_order_number = sl_order_number
    ASOF LEFT JOIN dated ON inv_item_sk = sl_item_sk AND inv_warehouse_sk = sl_warehouse_sk AND sl_sold_date >= d_date
)
SELECT sl_order_number, sl_line_no::INT AS sl_line_no, on_hand, on_hand_when_sold, outage,
       outage OR on_hand < sl_quantity AS is_short, applicable_price,
       applicable_price IS NULL OR abs(applicable_price - sl_unit_price) > 0.01 AS is_mispriced
FROM lines
