WITH closing AS (
    FROM inventory LEFT JOIN date_dim ON d_date_sk = inv_date_sk
    QUALIFY inv_date_sk = max(inv_date_sk) OVER (PARTITION BY inv_item_sk, inv_warehouse_sk, d_year, quarter(d_date))
)
SELECT d_year AS year, quarter(d_date)::INT AS quarter, name AS warehouse, rtrim(i_class, ' ') AS item_class,
       sum(inv_quantity_on_hand)::BIGINT AS on_hand_qty, count(*) AS item_count
FROM closing LEFT JOIN item_dim ON i_item_sk = inv_item_sk
LEFT JOIN master_data ON kind = 'warehouse' AND sk = inv_warehouse_sk
GROUP BY ALL
