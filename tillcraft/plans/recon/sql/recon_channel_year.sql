SELECT channel, d_year, count(*) AS line_items, count(DISTINCT order_number) AS orders, sum(quantity)::BIGINT AS qty,
       round(sum(ext_sales_price))::DECIMAL(22, 0) AS revenue, round(sum(net_profit))::DECIMAL(22, 0) AS net_profit,
       (100 * count(promo_sk) / count(*))::DECIMAL(28, 10)::DECIMAL(18, 2) AS promo_line_pct,
       (100 * sum(ext_sales_price) FILTER (promo_sk IS NOT NULL)::DOUBLE
            / nullif(sum(ext_sales_price), 0))::DECIMAL(28, 10)::DECIMAL(18, 2) AS promo_rev_pct,
       (100 * sum(ext_sales_price) FILTER (d_holiday = 'Y')::DOUBLE
            / nullif(sum(ext_sales_price), 0))::DECIMAL(28, 10)::DECIMAL(18, 2) AS holiday_rev_pct
FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk
GROUP BY channel, d_year
