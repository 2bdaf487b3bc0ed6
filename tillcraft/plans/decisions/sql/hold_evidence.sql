WITH cases AS (SELECT *, DATE '2026-01-05' AS day FROM sales_order WHERE so_state IN ('placed', 'held')),
stock AS (
    SELECT * FROM inventory QUALIFY inv_date_sk = max(inv_date_sk) OVER (PARTITION BY inv_item_sk, inv_warehouse_sk)
),
agreed AS (SELECT c_customer_sk, unnest(agreed_prices, recursive := true) FROM customer_dim),
listed AS (SELECT i_item_sk, unnest(list_prices, recursive := true) FROM item_dim),
priced AS (
    SELECT *,
           coalesce((SELECT list(price) FROM agreed WHERE c_customer_sk = so_customer_sk AND item_sk = sl_item_sk
                     AND price IS NOT NULL AND so_placed_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')),
                    (SELECT list(price) FROM listed WHERE i_item_sk = sl_item_sk AND channel = so_channel
                     AND price IS NOT NULL AND so_placed_date BETWEEN valid_from AND coalesce(valid_to, 'infinity'))
           ) AS prices
    FROM sales_line JOIN sales_order ON so_order_number = sl_order_number
    WHERE so_state IN ('placed', 'held')
),
checked AS (
    SELECT so_order_number, day, sl_line_no, sl_quantity - coalesce(inv_quantity_on_hand, 0) AS missing,
           missing > 0 OR EXISTS (FROM master_data WHERE kind = 'outage' AND parent_sk = sl_warehouse_sk
                                  AND day BETWEEN valid_from AND coalesce(valid_to, 'infinity')) AS short,
           list_max(list_filter(prices, lambda price: abs(price - sl_unit_price) > 0.01)) AS wrong_price,
           prices IS NULL OR wrong_price IS NOT NULL AS mispriced
    FROM priced JOIN (SELECT DISTINCT so_order_number, day FROM cases) USING (so_order_number)
    LEFT JOIN stock ON inv_item_sk = sl_item_sk AND inv_warehouse_sk = sl_warehouse_sk
),
findings(so_order_number, context, route, ref, amount) AS (
    SELECT so_order_number, 'shortfall', 'hold_sales', sl_line_no, missing::DECIMAL(22, 2) FROM checked WHERE short
    UNION ALL
    SELECT so_order_number, 'price_differences', 'hold_sales', sl_line_no, wrong_price FROM checked WHERE mispriced
    UNION ALL
    SELECT c.so_order_number, 'overdue', 'hold_ar', i.so_order_number, i.inv_amount - i.inv_paid
    FROM cases c JOIN sales_order i USING (so_customer_sk) WHERE i.inv_status = 'open' AND i.inv_due < c.day
)
SELECT so_order_number, context, row_number() OVER (kind ORDER BY ref)::INT AS row_no, route, ref, amount,
       count(*) OVER kind AS total, count(*) OVER kind > 5 AS truncated
FROM findings
WINDOW kind AS (PARTITION BY so_order_number, context)
QUALIFY row_no <= 5
