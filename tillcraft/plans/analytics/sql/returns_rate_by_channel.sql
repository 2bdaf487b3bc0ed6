WITH sold AS (
    SELECT channel, sum(ext_sales_price)::DECIMAL(22, 2) AS revenue
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk WHERE d_year = 2025 GROUP BY channel
),
returned AS (
    SELECT channel, sum(return_amt)::DECIMAL(22, 2) AS return_amt
    FROM returns_fact JOIN date_dim ON d_date_sk = returned_date_sk WHERE d_year = 2025 GROUP BY channel
)
SELECT channel, revenue, return_amt, 100 * return_amt::DOUBLE / nullif(revenue, 0) AS return_rate_pct
FROM (VALUES ('store'), ('web'), ('marketplace')) channels(channel)
LEFT JOIN sold USING (channel) LEFT JOIN returned USING (channel)
