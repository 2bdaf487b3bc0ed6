SELECT name AS warehouse, d_year, sum(ext_sales_price)::DECIMAL(22, 2) AS revenue
FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk JOIN master_data ON kind = 'warehouse' AND sk = warehouse_sk
WHERE channel = 'marketplace'
GROUP BY ALL
