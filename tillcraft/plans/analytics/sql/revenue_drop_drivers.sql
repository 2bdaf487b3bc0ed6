WITH members AS (
    SELECT channel, d_year, ext_sales_price,
           unnest(['warehouse', 'category', 'state', 'promotion', 'cohort']) AS dimension,
           unnest([warehouse_sk::VARCHAR, rtrim(i_category, ' '), bill_state, if(promo_sk IS NULL, 'no', 'yes'),
                   (floor(c_birth_year / 10)::INT * 10)::VARCHAR]) AS value
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk
    LEFT JOIN item_dim ON i_item_sk = item_sk LEFT JOIN customer_dim ON c_customer_sk = customer_sk
    WHERE d_year IN (2024, 2025) AND d_moy >= 7
),
sums AS (
    SELECT channel, dimension, coalesce(value, '(null)') AS member,
           coalesce(sum(ext_sales_price) FILTER (d_year = 2025), 0)::DECIMAL(22, 2) AS revenue_current,
           coalesce(sum(ext_sales_price) FILTER (d_year = 2024), 0)::DECIMAL(22, 2) AS revenue_prior,
           (revenue_current - revenue_prior)::DECIMAL(22, 2) AS change
    FROM members GROUP BY 1, 2, 3
)
SELECT *, 100 * change::DOUBLE / nullif(revenue_prior, 0) AS change_pct,
       row_number() OVER (PARTITION BY channel, dimension ORDER BY change, member)::INT AS drop_rank
FROM sums
