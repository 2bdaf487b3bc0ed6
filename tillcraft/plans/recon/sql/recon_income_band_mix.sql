SELECT channel, ib_lower_bound, ib_upper_bound, count(DISTINCT customer_sk) AS buyers
FROM sales_fact JOIN customer_dim ON c_customer_sk = customer_sk
WHERE channel IN ('web', 'marketplace') AND ib_lower_bound IS NOT NULL
GROUP BY ALL
