WITH sums AS (
    SELECT channel,
           sum(ext_sales_price) FILTER (d_year = 2025)::DECIMAL(22, 2) AS revenue_current,
           sum(ext_sales_price) FILTER (d_year = 2024)::DECIMAL(22, 2) AS revenue_prior
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk
    GROUP BY channel
)
SELECT channel, revenue_current, revenue_prior,
       100 * (revenue_current - revenue_prior)::DOUBLE / nullif(revenue_prior, 0) AS yoy_pct,
       revenue_current::DOUBLE / nullif(sum(revenue_current) OVER (), 0) AS share
FROM (VALUES ('store'), ('web'), ('marketplace')) channels(channel) LEFT JOIN sums USING (channel)
