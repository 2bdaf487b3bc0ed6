WITH periods AS (
    SELECT d_date_sk, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain,
           unnest([d_date, d_date - ((isodow(d_date) + 5) % 7)::INT, date_trunc('month', d_date),
                   date_trunc('quarter', d_date), date_trunc('year', d_date)])::DATE AS period_start
    FROM date_dim
)
SELECT channel, grain, period_start, sum(ext_sales_price)::DECIMAL(22, 2) AS revenue,
       sum(quantity)::BIGINT AS quantity, count(*) AS line_count, count(DISTINCT order_number) AS order_count,
       revenue::DOUBLE / order_count AS avg_order_value
FROM sales_fact JOIN periods ON d_date_sk = sold_date_sk
GROUP BY 1, 2, 3
