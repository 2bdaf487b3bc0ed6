SELECT inv_item_sk, inv_warehouse_sk, inv_date_sk AS date_sk, coalesce(inv_quantity_on_hand, 0) AS on_hand
FROM inventory
QUALIFY inv_date_sk = max(inv_date_sk) OVER (PARTITION BY inv_item_sk, inv_warehouse_sk)
