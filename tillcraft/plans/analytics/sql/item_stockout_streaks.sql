WITH marked AS (
    SELECT inv_item_sk AS item_sk, inv_warehouse_sk AS warehouse_sk, d_date, inv_quantity_on_hand AS quantity,
           (lag(inv_quantity_on_hand) OVER pair = 0 AND d_date - lag(d_date) OVER pair <= 7) IS NOT TRUE AS begins,
           max(d_date) OVER (PARTITION BY inv_item_sk, inv_warehouse_sk) AS newest
    FROM inventory JOIN date_dim ON d_date_sk = inv_date_sk
    WINDOW pair AS (PARTITION BY inv_item_sk, inv_warehouse_sk ORDER BY d_date)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY item_sk, warehouse_sk ORDER BY d_date) AS streak
    FROM marked WHERE quantity = 0
)
SELECT item_sk, warehouse_sk, min(d_date) AS first_date, max(d_date) AS last_date, count(*) AS weeks,
       max(d_date) = max(newest) AS ongoing
FROM numbered
GROUP BY item_sk, warehouse_sk, streak
