WITH sold AS (
    SELECT channel, d_year, d_moy, count(*) AS line_items, count(DISTINCT order_number) AS orders,
           round(sum(ext_sales_price))::DECIMAL(22, 0) AS revenue
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk GROUP BY ALL
),
returned AS (
    SELECT channel, d_year, d_moy, count(*) AS n, sum(return_amt) AS amount, sum(net_loss) AS loss
    FROM returns_fact JOIN date_dim ON d_date_sk = returned_date_sk GROUP BY ALL
)
SELECT sold.*, coalesce(n, 0) AS return_lines, round(coalesce(amount, 0))::DECIMAL(22, 0) AS return_amt,
       round(coalesce(loss, 0))::DECIMAL(22, 0) AS net_loss
FROM sold LEFT JOIN returned USING (channel, d_year, d_moy)
