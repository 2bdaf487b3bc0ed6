WITH moved AS (
    SELECT a.d_date_sk AS old_sk, b.d_date_sk AS new_sk
    FROM date_dim a JOIN date_dim b ON b.d_date = (a.d_date + INTERVAL 23 YEAR)::DATE
),
geo AS (SELECT * FROM master_data WHERE kind = 'geo' QUALIFY sk = min(sk) OVER (PARTITION BY code)),
regions AS (
    SELECT c_customer_sk, if(sk IS NULL, ca_state, state) AS region
    FROM customer_dim LEFT JOIN geo ON code = coalesce(trim(ca_state, ' '), '(null)')
),
sales AS (
    SELECT channel, customer_sk, coalesce(new_sk, sold_date_sk) AS d_date_sk, ext_sales_price * 23 AS exact
    FROM sales_fact LEFT JOIN moved ON old_sk = sold_date_sk
)
SELECT channel, d_year, quarter(d_date)::INT AS d_qoy, region, count(*) AS line_items,
       sum(if(abs(exact) < 100, exact, round(exact, -1)))::DECIMAL(22, 2) AS revenue
FROM sales JOIN date_dim USING (d_date_sk) LEFT JOIN regions ON c_customer_sk = customer_sk
GROUP BY 1, 2, 3, 4
