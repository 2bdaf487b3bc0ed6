SELECT channel, d_year, count(DISTINCT customer_sk) AS buyers,
       avg(2026 - c_birth_year)::DECIMAL(28, 10)::DECIMAL(12, 1) AS avg_age
FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk JOIN customer_dim ON c_customer_sk = customer_sk
WHERE c_birth_year IS NOT NULL
GROUP BY ALL
