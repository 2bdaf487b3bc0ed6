WITH yearly AS (
    SELECT channel, season, d_year, sum(ext_sales_price) AS amount
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk
    JOIN (VALUES ('h1', 1, 6), ('h2', 7, 12), ('nov', 11, 11)) seasons(season, lo, hi) ON d_moy BETWEEN lo AND hi
    WHERE d_year BETWEEN 2021 AND 2025
    GROUP BY ALL
)
SELECT channel, season, sum(amount) FILTER (d_year = 2025)::DECIMAL(22, 2) AS revenue,
       avg(amount) FILTER (d_year < 2025)::DOUBLE AS baseline,
       100 * (revenue - baseline) / nullif(baseline, 0) AS deviation_pct
FROM yearly
GROUP BY channel, season
