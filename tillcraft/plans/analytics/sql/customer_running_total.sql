SELECT order_number, item_sk, c_customer_id, d_date,
       sum(ext_sales_price) OVER (PARTITION BY customer_sk ORDER BY d_date)::DECIMAL(22, 2) AS running_total
FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk JOIN customer_dim ON c_customer_sk = customer_sk
WHERE channel = 'store'
