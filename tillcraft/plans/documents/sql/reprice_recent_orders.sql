WITH agreed AS (SELECT c_customer_sk, unnest(agreed_prices, recursive := true) FROM customer_dim),
listed AS (SELECT i_item_sk, unnest(list_prices, recursive := true) FROM item_dim),
priced AS (
    SELECT *,
           coalesce((SELECT list(price) FROM agreed WHERE c_customer_sk = so_customer_sk AND item_sk = sl_item_sk
                     AND price IS NOT NULL AND so_placed_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')),
                    (SELECT list(price) FROM listed WHERE i_item_sk = sl_item_sk AND channel = so_channel
                     AND price IS NOT NULL AND so_placed_date BETWEEN valid_from AND coalesce(valid_to, 'infinity'))
           ) AS prices
    FROM sales_line JOIN sales_order ON so_order_number = sl_order_number
    WHERE so_placed_date > DATE '2025-12-08'
)
SELECT so_order_number, so_value AS old_value, sum(list_max(prices) * sl_quantity)::DECIMAL(22, 2) AS new_value,
       count(*) AS line_count, count(*) FILTER (list_max(prices) <> sl_unit_price) AS changed_lines
FROM priced
GROUP BY so_order_number, so_value
HAVING count(prices) = count(*) AND new_value <= 40000
