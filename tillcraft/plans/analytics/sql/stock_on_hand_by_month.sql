WITH month_ends AS (
    SELECT date_trunc('month', d_date)::DATE AS month_start, inventory.*
    FROM inventory JOIN date_dim ON d_date_sk = inv_date_sk
    WHERE d_date <= DATE '2025-12-31'
    QUALIFY d_date = max(d_date) OVER (PARTITION BY inv_item_sk, inv_warehouse_sk, d_year, d_moy)
)
SELECT month_start, inv_warehouse_sk AS warehouse_sk, rtrim(i_category, ' ') AS category,
       sum(inv_quantity_on_hand)::BIGINT AS on_hand_qty, count(*) AS item_count
FROM month_ends JOIN item_dim ON i_item_sk = inv_item_sk
GROUP BY ALL
