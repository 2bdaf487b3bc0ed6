WITH sales AS (
    SELECT s.*, sold.d_date AS sold_on, delivered.d_date AS delivered_on,
           quantity > 0 AND ext_sales_price IS NOT NULL AND warehouse_sk IS NOT NULL AS complete,
           (ext_sales_price::DOUBLE / nullif(quantity, 0))::DECIMAL(28, 8)::DECIMAL(12, 2) AS unit_price
    FROM sales_fact s LEFT JOIN date_dim sold ON sold.d_date_sk = sold_date_sk
    LEFT JOIN date_dim delivered ON delivered.d_date_sk = delivered_date_sk
    WHERE channel IN ('web', 'marketplace')
),
buyers AS (
    SELECT channel, order_number, customer_sk AS buyer FROM sales WHERE customer_sk IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY channel, order_number ORDER BY count(*) DESC, customer_sk) = 1
),
headers AS (
    SELECT channel, order_number, buyer, min(sold_on) AS placed_date, max(delivered_on) AS delivered_date,
           sum(ext_sales_price) FILTER (complete)::DECIMAL(22, 2) AS order_value
    FROM sales JOIN buyers USING (channel, order_number)
    GROUP BY 1, 2, 3 HAVING bool_or(complete) AND min(sold_on) <= DATE '2026-01-05'
),
shippers AS (
    SELECT channel, order_number, warehouse_sk AS order_warehouse_sk FROM sales WHERE complete GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY channel, order_number ORDER BY count(*) DESC, warehouse_sk) = 1
)
SELECT channel, order_number + if(channel = 'web', 20000000, 0) AS document_number,
       row_number() OVER (PARTITION BY channel, order_number ORDER BY item_sk)::INT AS line_no, item_sk, quantity,
       unit_price, coalesce(sold_on, placed_date) AS sold_date, buyer AS customer_sk, placed_date, order_warehouse_sk,
       order_value
FROM sales JOIN headers USING (channel, order_number) JOIN shippers USING (channel, order_number)
WHERE complete
