WITH sums AS (
    SELECT code AS store_code, d_year, count(DISTINCT store_sk) AS versions,
           sum(ext_sales_price)::DECIMAL(22, 2) AS revenue
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk JOIN master_data ON kind = 'store' AND sk = store_sk
    WHERE channel = 'store'
    GROUP BY ALL
)
SELECT store_code, d_year,
       (SELECT name FROM master_data
        WHERE kind = 'store' AND code IS NOT DISTINCT FROM store_code AND valid_to IS NULL
        ORDER BY sk DESC LIMIT 1) AS current_name,
       versions, revenue
FROM sums
