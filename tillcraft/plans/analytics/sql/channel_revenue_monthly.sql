SELECT channel, d_year, d_moy, sum(ext_sales_price)::DECIMAL(22, 2) AS revenue
FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk
GROUP BY ALL
