WITH sums AS (
    SELECT channel, d_year, rtrim(i_category, ' ') AS category, sum(ext_sales_price)::DECIMAL(22, 2) AS revenue
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk JOIN item_dim ON i_item_sk = item_sk
    GROUP BY ALL
)
SELECT channel, d_year, category,
       coalesce((SELECT nullif(name_cs, '') FROM master_data
                 WHERE kind = 'category' AND code = category ORDER BY sk LIMIT 1), category) AS label_cs,
       revenue
FROM sums
