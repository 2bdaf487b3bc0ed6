SELECT d_year, inv_warehouse_sk AS warehouse_sk, count(*) AS snapshot_rows,
       count(*) FILTER (inv_quantity_on_hand = 0) AS zero_rows,
       count(DISTINCT inv_item_sk) FILTER (inv_quantity_on_hand = 0) AS items_with_zero,
       (100 * zero_rows / snapshot_rows)::DECIMAL(28, 10)::DECIMAL(18, 2) AS zero_pct
FROM inventory JOIN date_dim ON d_date_sk = inv_date_sk
GROUP BY GROUPING SETS ((d_year, inv_warehouse_sk), (d_year))
