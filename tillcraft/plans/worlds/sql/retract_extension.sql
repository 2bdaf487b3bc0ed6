WITH base AS (SELECT d_date_sk FROM date_dim WHERE d_date = DATE '2025-06-30'),
sales AS (SELECT *, sold_date_sk > (FROM base) AS removed FROM sales_fact),
facts AS (
    SELECT 'sale' AS fact, channel, removed, quantity FROM sales
    UNION ALL
    SELECT 'return', channel, removed, return_quantity
    FROM returns_fact LEFT JOIN sales USING (channel, order_number, item_sk)
    UNION ALL SELECT 'stock', NULL, inv_date_sk > (FROM base), inv_quantity_on_hand FROM inventory
)
SELECT fact, channel, count(*) FILTER (removed) AS rows_removed, count(*) FILTER (removed IS NOT TRUE) AS rows_kept,
       sum(quantity) FILTER (removed IS NOT TRUE)::BIGINT AS quantity_kept
FROM facts
GROUP BY ALL
