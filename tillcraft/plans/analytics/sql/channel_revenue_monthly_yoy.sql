WITH months AS (
    SELECT channel, d_moy AS month_of_year,
           coalesce(sum(ext_sales_price) FILTER (d_year = 2025), 0)::DECIMAL(22, 2) AS revenue_current,
           coalesce(sum(ext_sales_price) FILTER (d_year = 2024), 0)::DECIMAL(22, 2) AS revenue_prior,
           100 * (revenue_current - revenue_prior)::DOUBLE / nullif(revenue_prior, 0) AS yoy_pct
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk
    WHERE d_year IN (2024, 2025)
    GROUP BY channel, d_moy
)
SELECT *, row_number() OVER (PARTITION BY channel ORDER BY yoy_pct NULLS LAST, month_of_year)::INT AS decline_rank
FROM months
