-- The copies that extend_facts makes, with the quantity and amount of their templates.
WITH template AS (
    SELECT d_date_sk FROM date_dim WHERE d_week_seq IN (
        SELECT d_week_seq FROM date_dim WHERE d_year = 2024 GROUP BY ALL HAVING count(*) = 7 ORDER BY 1 LIMIT 52)
),
cycles AS (
    SELECT d_date_sk, unnest(range(1, 30)) AS k,
           (SELECT max(d_date_sk) FROM date_dim
            WHERE d_week_seq = (SELECT d_week_seq FROM date_dim WHERE d_date = DATE '2026-10-31')) AS last_sk
    FROM template
),
base_ends AS (
    SELECT channel, max(d_date_sk) AS base_end FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk GROUP BY ALL
),
sales AS (
    SELECT * FROM sales_fact JOIN cycles ON d_date_sk = sold_date_sk JOIN base_ends USING (channel)
    WHERE sold_date_sk + 364 * k BETWEEN base_end + 1 AND last_sk
)
SELECT 'sale' AS fact, channel, order_number + 100000000 * k AS order_number, item_sk, warehouse_sk,
       sold_date_sk + 364 * k AS date_sk, quantity, ext_sales_price::DECIMAL(14, 2) AS amount
FROM sales
UNION ALL
SELECT 'return', channel, order_number + 100000000 * k, item_sk, r.warehouse_sk, returned_date_sk + 364 * k,
       return_quantity, return_amt
FROM returns_fact r JOIN sales USING (channel, order_number, item_sk)
WHERE returned_date_sk IS NULL OR returned_date_sk + 364 * k <= last_sk
UNION ALL
SELECT 'stock', NULL, NULL, inv_item_sk, inv_warehouse_sk, inv_date_sk + 364 * k, inv_quantity_on_hand, NULL
FROM inventory JOIN cycles ON d_date_sk = inv_date_sk
WHERE inv_date_sk + 364 * k <= last_sk
  AND inv_date_sk + 364 * k > (SELECT max(inv_date_sk) FROM inventory JOIN date_dim ON d_date_sk = inv_date_sk)
