SELECT 'sales_fact' AS table_name, count(*) AS row_count FROM sales_fact
UNION ALL SELECT 'returns_fact', count(*) FROM returns_fact
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'date_dim', count(*) FROM date_dim
UNION ALL SELECT 'item_dim', count(*) FROM item_dim
UNION ALL SELECT 'customer_dim', count(*) FROM customer_dim
UNION ALL SELECT 'master_data', count(*) FROM master_data
