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
requested AS (
    SELECT channel, order_number, item_sk, buyer, greatest(d_date, delivered_on) AS requested_date,
           least(greatest(coalesce(return_quantity, 1), 1), quantity) AS units, unit_price, reason_sk
    FROM returns_fact JOIN date_dim ON d_date_sk = returned_date_sk
    JOIN sales USING (channel, order_number, item_sk) JOIN buyers USING (channel, order_number)
    WHERE complete AND d_date <= DATE '2026-01-05' AND delivered_on <= DATE '2026-01-05'
)
SELECT channel, order_number, item_sk,
       1000000 + row_number() OVER (ORDER BY requested_date, channel, order_number, item_sk) AS line_id,
       dense_rank() OVER (ORDER BY requested_date, channel, order_number) AS request_number,
       row_number() OVER (PARTITION BY requested_date, channel, order_number ORDER BY item_sk)::INT AS line_no,
       buyer AS customer_sk, requested_date, units AS quantity, unit_price,
       CASE WHEN reason_sk IN (1, 2, 5, 15) THEN 'damaged' WHEN reason_sk = 3 THEN 'did_not_arrive'
            WHEN reason_sk IN (16, 17) THEN 'wrong_size' ELSE 'other' END AS reason
FROM requested
