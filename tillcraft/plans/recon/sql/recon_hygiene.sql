WITH days AS (
    SELECT channel || '_sales_dates' AS metric, d_date FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk
    UNION ALL SELECT 'inventory_dates', d_date FROM inventory JOIN date_dim ON d_date_sk = inv_date_sk
    UNION ALL
    SELECT unnest(['store_sales_dates', 'web_sales_dates', 'marketplace_sales_dates', 'inventory_dates']), NULL
),
store AS (SELECT * FROM sales_fact WHERE channel = 'store')
SELECT metric, min(d_date) || ' .. ' || max(d_date) AS value FROM days GROUP BY metric
UNION ALL
SELECT 'store_sold_date_null_pct', (100 * avg((sold_date_sk IS NULL)::INT))::DECIMAL(28, 10)::DECIMAL(18, 2)::VARCHAR
FROM store
UNION ALL
SELECT 'store_customer_null_pct', (100 * avg((customer_sk IS NULL)::INT))::DECIMAL(28, 10)::DECIMAL(18, 2)::VARCHAR
FROM store
UNION ALL
SELECT 'categories', string_agg(c, ' | ' ORDER BY c) FROM (SELECT DISTINCT rtrim(i_category, ' ') AS c FROM item_dim)
UNION ALL SELECT 'n_classes', count(DISTINCT rtrim(i_class, ' '))::VARCHAR FROM item_dim
UNION ALL SELECT 'n_brands', count(DISTINCT rtrim(i_brand, ' '))::VARCHAR FROM item_dim
