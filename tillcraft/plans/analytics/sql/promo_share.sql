SELECT coalesce(s.channel, 'all') AS channel, d_year,
       sum(CASE WHEN promo_sk IS NOT NULL THEN ext_sales_price ELSE 0 END)::DECIMAL(22, 2) AS promo_revenue,
       sum(ext_sales_price)::DECIMAL(22, 2) AS total_revenue,
       100 * promo_revenue::DOUBLE / nullif(total_revenue, 0) AS promo_share_pct
FROM sales_fact s JOIN date_dim ON d_date_sk = sold_date_sk
GROUP BY GROUPING SETS ((s.channel, d_year), (d_year))
