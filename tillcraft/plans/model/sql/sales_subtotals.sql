WITH sales AS (
    SELECT *, d_year AS year, rtrim(i_category, ' ') AS category, rtrim(hd_buy_potential, ' ') AS buy_potential
    FROM sales_fact LEFT JOIN date_dim ON d_date_sk = sold_date_sk LEFT JOIN item_dim ON i_item_sk = item_sk
    LEFT JOIN customer_dim ON c_customer_sk = customer_sk
)
SELECT (3 - bit_count(grouping(year, category, buy_potential)))::INTEGER AS depth, year, category, buy_potential,
       sum(ext_sales_price)::DECIMAL(22, 2) AS revenue, sum(quantity)::BIGINT AS quantity, count(*) AS line_count,
       count(DISTINCT (channel, order_number)) AS order_count
FROM sales
GROUP BY ROLLUP (year, category, buy_potential)
HAVING count(*) > 0
