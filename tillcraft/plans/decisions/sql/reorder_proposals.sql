WITH stock AS (
    SELECT * FROM inventory QUALIFY inv_date_sk = max(inv_date_sk) OVER (PARTITION BY inv_item_sk, inv_warehouse_sk)
),
demand AS (
    SELECT sl_item_sk AS item_sk, sl_warehouse_sk AS warehouse_sk, sum(sl_quantity)::BIGINT * 0.125 AS weekly
    FROM sales_line WHERE sl_sold_date BETWEEN DATE '2025-11-10' AND DATE '2026-01-05' GROUP BY ALL
)
SELECT item_sk, warehouse_sk, coalesce(inv_quantity_on_hand, 0) AS on_hand,
       round(weekly, 2)::DECIMAL(12, 2) AS weekly_demand, ceil(6 * weekly - on_hand)::BIGINT AS proposed_qty,
       -row_number() OVER (ORDER BY item_sk, warehouse_sk) AS proposal_id
FROM demand LEFT JOIN stock ON inv_item_sk = item_sk AND inv_warehouse_sk = warehouse_sk
WHERE on_hand < 3 * weekly
