-- The keys from which overwrite_sampled_slices chooses.
WITH weeks AS (
    SELECT d_date_sk, d_week_seq - (SELECT d_week_seq FROM date_dim WHERE d_date = DATE '2025-01-01') + 1 AS week
    FROM date_dim
)
SELECT 'stock' AS target, inv_item_sk AS sample_key, count(*) AS slice_rows,
       count(*) FILTER (inv_quantity_on_hand IS DISTINCT FROM 0) AS differing_rows
FROM inventory JOIN weeks ON d_date_sk = inv_date_sk
WHERE inv_warehouse_sk = 5 AND week BETWEEN 31 AND 47
GROUP BY inv_item_sk
UNION ALL
SELECT 'reason', order_number, count(*), count(*) FILTER (reason_sk IS DISTINCT FROM 3)
FROM returns_fact JOIN weeks ON d_date_sk = returned_date_sk
WHERE channel = 'marketplace' AND warehouse_sk = 5 AND week BETWEEN 33 AND 49
GROUP BY order_number
