WITH products AS (
    SELECT channel, d_year, i_item_id, rtrim(i_product_name, ' ') AS product_name,
           sum(ext_sales_price)::DECIMAL(22, 2) AS revenue
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk JOIN item_dim ON i_item_sk = item_sk
    GROUP BY ALL
)
SELECT channel, d_year,
       row_number() OVER (PARTITION BY channel, d_year
                          ORDER BY revenue DESC NULLS LAST, i_item_id, product_name NULLS LAST)::INT AS position,
       i_item_id, product_name, revenue
FROM products
QUALIFY position <= 10
