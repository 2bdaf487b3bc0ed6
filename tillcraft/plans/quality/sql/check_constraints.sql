SELECT 'sales_key' AS rule, count(*) AS checked_rows,
       count(*) - count(DISTINCT (channel, order_number, item_sk)) AS violations
FROM sales_fact
UNION ALL
SELECT 'stock_key', count(*), count(*) - count(DISTINCT (inv_date_sk, inv_item_sk, inv_warehouse_sk)) FROM inventory
UNION ALL SELECT 'ledger_key', count(*), count(*) - count(DISTINCT entry_id) FROM run_ledger
UNION ALL SELECT 'event_key', count(*), count(*) - count(DISTINCT (feed_id, seq)) FROM event_feed
UNION ALL SELECT 'sales_quantity', count(*), count(*) FILTER (quantity < 1) FROM sales_fact
UNION ALL
SELECT 'item_fields', count(*), count(i_category) FILTER (
    i_product_name IS NULL OR i_brand IS NULL OR i_manufact IS NULL OR i_size IS NULL OR i_container IS NULL)
FROM item_dim
UNION ALL
SELECT 'item_category', count(*), count(i_category) FILTER (
    NOT EXISTS (FROM master_data WHERE kind = 'category' AND code = trim(i_category, ' ')))
FROM item_dim
UNION ALL SELECT 'customer_state', count(*), count(*) FILTER (ca_state NOT SIMILAR TO '[A-Z]{2}') FROM customer_dim
UNION ALL SELECT 'customer_zip', count(*), count(*) FILTER (ca_zip NOT SIMILAR TO '[0-9]{5}') FROM customer_dim
