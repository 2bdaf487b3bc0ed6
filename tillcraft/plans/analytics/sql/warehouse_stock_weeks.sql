SELECT name AS warehouse, d_year, d_week_seq, count(*) FILTER (inv_quantity_on_hand = 0) AS zero_rows,
       count(*) AS total_rows, sum(inv_quantity_on_hand)::BIGINT AS on_hand_qty
FROM inventory JOIN date_dim ON d_date_sk = inv_date_sk JOIN master_data ON kind = 'warehouse' AND sk = inv_warehouse_sk
GROUP BY ALL
