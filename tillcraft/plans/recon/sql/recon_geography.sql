WITH sales AS (SELECT * FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk),
seen AS (
    SELECT 'store' AS lens, state AS place, sales.*
    FROM sales JOIN master_data ON kind = 'store' AND sk = store_sk WHERE channel = 'store'
    UNION ALL
    SELECT 'customer', ca_state, sales.*
    FROM sales JOIN customer_dim ON c_customer_sk = customer_sk WHERE channel IN ('web', 'marketplace')
    UNION ALL
    SELECT 'billing', bill_state, sales.* FROM sales WHERE bill_state IS NOT NULL
)
SELECT lens, channel, rtrim(place, ' ') AS state, d_year, round(sum(ext_sales_price))::DECIMAL(22, 0) AS revenue,
       if(lens = 'store', count(DISTINCT store_sk), NULL) AS stores
FROM seen
GROUP BY 1, 2, 3, 4
