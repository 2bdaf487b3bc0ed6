WITH parents(parent, value) AS (
    SELECT 'item', i_item_sk::VARCHAR FROM item_dim
    UNION SELECT 'customer', c_customer_sk FROM customer_dim
    UNION SELECT 'date', d_date_sk FROM date_dim
    UNION SELECT kind, sk FROM master_data WHERE kind IN ('store', 'warehouse', 'reason')
    UNION SELECT 'order', so_order_number FROM sales_order
    UNION SELECT 'sale', concat_ws(':', channel, order_number, item_sk) FROM sales_fact
),
keys(foreign_key, parent, used) AS (
    SELECT 'sales_fact.item_sk', 'item', list(item_sk::VARCHAR) FROM sales_fact
    UNION ALL SELECT 'sales_fact.customer_sk', 'customer', list(customer_sk) FROM sales_fact
    UNION ALL SELECT 'sales_fact.sold_date_sk', 'date', list(sold_date_sk) FROM sales_fact
    UNION ALL SELECT 'sales_fact.store_sk', 'store', list(store_sk) FROM sales_fact
    UNION ALL SELECT 'sales_fact.warehouse_sk', 'warehouse', list(warehouse_sk) FROM sales_fact
    UNION ALL SELECT 'returns_fact.item_sk', 'item', list(item_sk) FROM returns_fact
    UNION ALL SELECT 'returns_fact.customer_sk', 'customer', list(customer_sk) FROM returns_fact
    UNION ALL SELECT 'returns_fact.returned_date_sk', 'date', list(returned_date_sk) FROM returns_fact
    UNION ALL SELECT 'returns_fact.reason_sk', 'reason', list(reason_sk) FROM returns_fact
    UNION ALL SELECT 'returns_fact.order_number', 'sale', list(concat_ws(':', channel, order_number, item_sk))
              FROM returns_fact
    UNION ALL SELECT 'inventory.inv_item_sk', 'item', list(inv_item_sk) FROM inventory
    UNION ALL SELECT 'sales_order.so_customer_sk', 'customer', list(so_customer_sk) FROM sales_order
    UNION ALL SELECT 'sales_line.sl_order_number', 'order', list(sl_order_number) FROM sales_line
    UNION ALL SELECT 'sales_line.sl_item_sk', 'item', list(sl_item_sk) FROM sales_line
    UNION ALL SELECT 'return_request_line.rr_order_number', 'order', list(rr_order_number) FROM return_request_line
    UNION ALL SELECT 'return_request_line.rl_item_sk', 'item', list(rl_item_sk) FROM return_request_line
    UNION ALL SELECT 'return_request_line.rl_requested_variant_sk', 'item', list(rl_requested_variant_sk)
              FROM return_request_line
),
uses AS (SELECT foreign_key, parent, unnest(list_append(used, NULL)) AS value FROM keys)
SELECT foreign_key, count(uses.value) AS checked_rows,
       count(uses.value) FILTER (parents.value IS NULL) AS orphan_rows,
       count(DISTINCT uses.value) FILTER (parents.value IS NULL) AS orphan_keys
FROM uses LEFT JOIN parents ON parents.parent = uses.parent AND parents.value = uses.value
GROUP BY foreign_key
