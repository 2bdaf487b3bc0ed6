WITH cases AS (SELECT *, DATE '2026-01-05' AS day FROM return_request_line WHERE rl_state = 'received'),
stock AS (
    SELECT * FROM inventory QUALIFY inv_date_sk = max(inv_date_sk) OVER (PARTITION BY inv_item_sk, inv_warehouse_sk)
),
evidence AS (
    SELECT c.*, rl_reason IN ('damaged', 'did_not_arrive') AS faulty,
           (SELECT so_delivered_date FROM sales_order
            WHERE so_order_number = rr_order_number AND so_customer_sk = rl_customer_sk) AS delivered,
           EXISTS (FROM sales_line WHERE sl_order_number = rr_order_number AND sl_item_sk = rl_item_sk) AS ordered,
           (SELECT coalesce(sum(r.rl_quantity * r.rl_unit_price), 0) FROM return_request_line r
            WHERE r.rl_customer_sk = c.rl_customer_sk AND r.rl_state <> 'rejected'
              AND r.rr_requested_date >= day - 365) AS returned,
           (SELECT sum(sl_ext_sales_price) FROM sales_line
            WHERE sl_customer_sk = rl_customer_sk AND sl_sold_date >= day - 365) AS bought,
           (SELECT sum(r.rl_quantity * r.rl_unit_price) FROM return_request_line r
            WHERE r.rl_request_number = c.rl_request_number)::DECIMAL(22, 2) AS request_value,
           coalesce(item.inv_quantity_on_hand, 0) >= rl_quantity AS item_stocked,
           coalesce(variant.inv_quantity_on_hand, 0) >= rl_quantity AS variant_stocked
    FROM cases c LEFT JOIN customer_dim ON c_customer_sk = rl_customer_sk
    LEFT JOIN stock item ON item.inv_item_sk = rl_item_sk AND item.inv_warehouse_sk = c_center_sk
    LEFT JOIN stock variant ON variant.inv_item_sk = rl_requested_variant_sk AND variant.inv_warehouse_sk = c_center_sk
)
SELECT rl_line_id,
       CASE WHEN delivered IS NULL OR NOT ordered THEN 'reject_not_ours'
            WHEN delivered < day - 30 THEN 'reject_late'
            WHEN (returned - 0.40 * bought) * sign(bought) > 0 THEN 'reject_abuse'
            WHEN request_value > 500 THEN 'to_customer_care'
            WHEN faulty AND rl_quantity * rl_unit_price < 15 THEN 'refund_no_return'
            WHEN faulty AND item_stocked THEN 'replacement_no_return'
            WHEN rl_requested_resolution = 'exchange' AND variant_stocked THEN 'exchange'
            ELSE 'refund_after_return' END AS route,
       returned::DOUBLE / nullif(bought, 0) AS share, request_value
FROM evidence
