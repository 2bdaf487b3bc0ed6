WITH lapsed AS (
    SELECT so_customer_sk AS c_customer_sk,
           count(*) FILTER (so_placed_date BETWEEN DATE '2024-01-05' AND DATE '2025-01-05') AS orders_before
    FROM sales_order GROUP BY 1
    HAVING orders_before >= 4 AND NOT bool_or(so_placed_date BETWEEN DATE '2025-01-05' AND DATE '2026-01-05')
),
top_bands AS (SELECT DISTINCT ib_lower_bound FROM customer_dim ORDER BY 1 DESC NULLS LAST LIMIT 2)
SELECT c_customer_sk, orders_before, if(ib_lower_bound IN (FROM top_bands), 'premium', 'standard') AS offer,
       '2026-Q1' AS mail_quarter
FROM lapsed JOIN customer_dim USING (c_customer_sk)
WHERE NOT EXISTS (FROM run_ledger WHERE entry_type = 'mail' AND subject = '{"customer_sk":' || c_customer_sk || '}'
                  AND written_at >= TIMESTAMPTZ '2025-10-05 00:00:00+00')
