WITH centers AS (
    SELECT sl_customer_sk, sl_warehouse_sk AS center_sk FROM sales_line GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY sl_customer_sk ORDER BY count(*) DESC, sl_warehouse_sk) = 1
)
SELECT c_customer_sk, center_sk, center_sk IS DISTINCT FROM c_center_sk AS changed,
       'customer-' || c_customer_sk || '@customers.example' AS email
FROM customer_dim LEFT JOIN centers ON sl_customer_sk = c_customer_sk
