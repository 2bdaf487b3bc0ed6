WITH periods(period, first_day, last_day) AS (
    VALUES ('last_month', DATE '2025-11-01', DATE '2025-11-30'),
           ('last_12_months', DATE '2024-12-01', DATE '2025-11-30'),
           ('this_quarter', DATE '2025-10-01', DATE '2025-12-31'),
           ('this_year', DATE '2025-01-01', DATE '2025-12-31')
),
items AS (
    SELECT 'none' AS text_filter, * FROM item_dim
    UNION ALL SELECT 'prefix', * FROM item_dim WHERE i_product_name LIKE 'Quor%'
    UNION ALL SELECT 'contains', * FROM item_dim WHERE i_product_name LIKE '%avix%'
)
SELECT period, text_filter, channel, rtrim(i_category, ' ') AS category, count(*) AS line_count,
       sum(ext_sales_price)::DECIMAL(22, 2) AS revenue
FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk JOIN items ON i_item_sk = item_sk
JOIN periods ON d_date BETWEEN first_day AND last_day
WHERE channel = 'store' OR warehouse_sk IN (1, 4)
GROUP BY ALL
