WITH buyers AS (
    SELECT c_customer_sk, rtrim(hd_buy_potential, ' ') AS buy_potential, sum(ext_sales_price) AS revenue
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk JOIN customer_dim ON c_customer_sk = customer_sk
    WHERE d_date >= DATE '2025-01-01' AND d_date < DATE '2026-01-01' AND hd_buy_potential IS NOT NULL
    GROUP BY ALL
)
SELECT buy_potential, count(*) AS customers, avg(revenue)::DOUBLE AS avg_revenue
FROM buyers
WHERE revenue IS NOT NULL
GROUP BY ALL
