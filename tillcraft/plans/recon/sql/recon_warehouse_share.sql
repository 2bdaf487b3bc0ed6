SELECT channel, coalesce(name, '(null)') AS warehouse, d_year, count(*) AS line_items,
       round(sum(ext_sales_price))::DECIMAL(22, 0) AS revenue
FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk
LEFT JOIN master_data ON kind = 'warehouse' AND sk = warehouse_sk
WHERE channel IN ('web', 'marketplace')
GROUP BY ALL
