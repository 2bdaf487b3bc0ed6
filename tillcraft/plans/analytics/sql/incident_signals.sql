WITH sales AS (SELECT * FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk WHERE channel = 'marketplace'),
yearly AS (
    SELECT warehouse_sk, d_year, sum(ext_sales_price) FILTER (d_moy >= 7) AS h2,
           sum(ext_sales_price) FILTER (d_moy = 11) AS nov
    FROM sales WHERE d_year BETWEEN 2021 AND 2025 GROUP BY ALL
),
revenue AS (
    SELECT warehouse_sk,
           100 * (max(h2) FILTER (d_year = 2025)::DOUBLE / nullif(avg(h2) FILTER (d_year < 2025), 0) - 1) AS h2_pct,
           100 * (max(nov) FILTER (d_year = 2025)::DOUBLE / nullif(avg(nov) FILTER (d_year < 2025), 0) - 1) AS nov_pct
    FROM yearly GROUP BY warehouse_sk
),
dry_weeks AS (
    SELECT inv_warehouse_sk FROM inventory JOIN date_dim ON d_date_sk = inv_date_sk WHERE d_year = 2025
    GROUP BY inv_warehouse_sk, d_week_seq HAVING 2 * count(*) FILTER (inv_quantity_on_hand = 0) >= count(*)
),
late AS (
    SELECT warehouse_sk, 100 * count(*) FILTER (reason_sk = 3) / count(*) AS late_reason_pct
    FROM returns_fact JOIN date_dim ON d_date_sk = returned_date_sk
    WHERE channel = 'marketplace'
      AND d_week_seq - (SELECT d_week_seq FROM date_dim WHERE d_date = DATE '2025-01-01') + 1 BETWEEN 33 AND 49
    GROUP BY warehouse_sk
)
SELECT sk AS warehouse_sk, h2_pct, nov_pct,
       (SELECT count(*) FROM dry_weeks WHERE inv_warehouse_sk = sk) AS stockout_weeks, late_reason_pct,
       (SELECT count(DISTINCT rtrim(ca_state, ' ')) FROM sales JOIN customer_dim ON c_customer_sk = customer_sk
        WHERE sales.warehouse_sk = sk AND d_year = 2025) AS regions
FROM master_data LEFT JOIN revenue ON revenue.warehouse_sk = sk LEFT JOIN late ON late.warehouse_sk = sk
WHERE kind = 'warehouse'
