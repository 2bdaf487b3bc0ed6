-- The true counts that approx_buyers_cube estimates.
SELECT grouping(channel, d_year, category)::INT AS rolled_up, channel, d_year, category, count(*) AS line_count,
       count(DISTINCT customer_sk) AS buyers, count(DISTINCT sale) AS orders
FROM (
    SELECT *, rtrim(i_category, ' ') AS category, channel || ':' || order_number AS sale
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk JOIN item_dim ON i_item_sk = item_sk
)
GROUP BY CUBE (channel, d_year, category)
