WITH moved AS (
    SELECT a.d_date_sk AS old_sk, b.d_date_sk AS new_sk
    FROM date_dim a JOIN date_dim b ON b.d_date = (a.d_date + INTERVAL 23 YEAR)::DATE
)
SELECT 'sale' AS fact, channel, order_number, item_sk, coalesce(s.new_sk, sold_date_sk) AS date_sk,
       coalesce(d.new_sk, delivered_date_sk) AS delivered_date_sk
FROM sales_fact LEFT JOIN moved s ON s.old_sk = sold_date_sk LEFT JOIN moved d ON d.old_sk = delivered_date_sk
UNION ALL
SELECT 'return', channel, order_number, item_sk, coalesce(new_sk, returned_date_sk), NULL
FROM returns_fact LEFT JOIN moved ON old_sk = returned_date_sk
