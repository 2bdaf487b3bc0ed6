WITH roles(route, role) AS (
    VALUES ('hold_sales', 'sales'), ('hold_ar', 'ar'), ('damaged', 'customer_care'), ('money_overdue', 'finance'),
           ('goods_overdue', 'logistics')
)
SELECT run_id, role, count(DISTINCT subject) AS notices, max(written_at) AS closed_at
FROM run_ledger JOIN roles USING (route)
WHERE entry_type = 'verdict' AND subject IS NOT NULL
GROUP BY ALL
