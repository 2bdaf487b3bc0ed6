-- The orders from which delete_orders_cascade chooses.
WITH weeks AS (
    SELECT d_date_sk, d_week_seq - (SELECT d_week_seq FROM date_dim WHERE d_date = DATE '2025-01-01') + 1 AS week
    FROM date_dim
)
SELECT order_number, count(*) AS sale_rows, count(r.item_sk) AS return_rows
FROM sales_fact s JOIN weeks ON d_date_sk = sold_date_sk LEFT JOIN returns_fact r USING (channel, order_number, item_sk)
WHERE channel = 'marketplace' AND s.warehouse_sk = 5 AND week BETWEEN 32 AND 48
GROUP BY ALL
