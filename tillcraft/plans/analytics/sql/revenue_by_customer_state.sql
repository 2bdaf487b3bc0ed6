SELECT channel, d_year, rtrim(bill_state, ' ') AS state, sum(ext_sales_price)::DECIMAL(22, 2) AS revenue
FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk
WHERE bill_state IS NOT NULL
GROUP BY ALL
