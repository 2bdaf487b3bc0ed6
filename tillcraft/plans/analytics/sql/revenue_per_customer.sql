SELECT c_customer_sk, c_customer_id, c_birth_year, sum(ext_sales_price)::DECIMAL(22, 2) AS revenue
FROM sales_fact JOIN customer_dim ON c_customer_sk = customer_sk
GROUP BY ALL
