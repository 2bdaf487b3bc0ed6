WITH buyers AS (
    SELECT d_year, customer_sk, bool_or(channel = 'store') AS bought_store, bool_or(channel = 'web') AS bought_web,
           bool_or(channel = 'marketplace') AS bought_marketplace
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk
    GROUP BY ALL
)
SELECT d_year, bought_store, bought_web, bought_marketplace, count(*) AS customers,
       count(customer_sk) AS known_customers
FROM buyers
GROUP BY ALL
