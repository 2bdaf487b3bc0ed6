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
lines AS (
    SELECT *, coalesce(sold_on, placed_date) AS sold_date
    FROM sales JOIN headers USING (channel, order_number) WHERE complete
),
medians AS (
    SELECT item_sk, channel,
           list_sort(coalesce(list(unit_price) FILTER (year(sold_date) = 2024), list(unit_price))) AS paid,
           paid[(len(paid) + 1) // 2] AS median
    FROM lines WHERE unit_price > 0 GROUP BY 1, 2
),
requested AS (
    SELECT channel, order_number, item_sk, buyer, greatest(d_date, delivered_on) AS requested_date,
           least(greatest(coalesce(return_quantity, 1), 1), quantity) AS units, unit_price, reason_sk
    FROM returns_fact JOIN date_dim ON d_date_sk = returned_date_sk
    JOIN sales USING (channel, order_number, item_sk) JOIN buyers USING (channel, order_number)
    WHERE complete AND d_date <= DATE '2026-01-05' AND delivered_on <= DATE '2026-01-05'
)
SELECT 'orders' AS step, count(*) AS row_count, sum(order_value)::DECIMAL(22, 2) AS amount,
       max(placed_date) AS last_date
FROM headers
UNION ALL SELECT 'order_lines', count(*), sum(quantity * unit_price)::DECIMAL(22, 2), max(sold_date) FROM lines
UNION ALL
SELECT 'price_list', 2 * count(*), sum(median + round(median * 0.97, 2))::DECIMAL(22, 2), max(DATE '2024-01-01')
FROM medians
UNION ALL
SELECT 'invoices', count(*), sum(order_value)::DECIMAL(22, 2), max(coalesce(delivered_date, placed_date) + 14)
FROM headers
UNION ALL
SELECT 'customer_centers', count(DISTINCT buyer), NULL, NULL FROM lines JOIN customer_dim ON c_customer_sk = buyer
UNION ALL SELECT 'return_lines', count(*), sum(units * unit_price)::DECIMAL(22, 2), max(requested_date) FROM requested
