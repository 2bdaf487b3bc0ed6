SELECT channel, d_year, d_year - c_birth_year AS buyer_age, count(*) AS order_lines
FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk JOIN customer_dim ON c_customer_sk = customer_sk
WHERE c_birth_year IS NOT NULL
GROUP BY ALL
