WITH newest AS (
    SELECT subject, route FROM run_ledger
    WHERE entry_type = 'verdict' AND recipe = 'release_order'
      AND route IN ('hold_sales', 'hold_ar', 'release_confirmed', 'release')
    QUALIFY run_id = first_value(run_id) OVER (PARTITION BY subject ORDER BY as_of DESC, run_id DESC)
),
decided AS (
    SELECT subject, bool_or(route = 'hold_sales') AS sales, bool_or(route = 'hold_ar') AS ar,
           bool_or(route = 'release_confirmed') AS confirm
    FROM newest GROUP BY subject
),
outcomes AS (
    SELECT *, CASE WHEN subject IS NULL THEN 'untouched'
                   WHEN so_state NOT IN ('placed', 'held') THEN 'rejected'
                   WHEN sales OR ar THEN if(so_state = 'held', 'silent', 'applied')
                   WHEN confirm THEN 'waiting' ELSE 'applied' END AS outcome,
           outcome NOT IN ('applied', 'silent') AS stays
    FROM sales_order LEFT JOIN decided ON subject = '{"order_number":' || so_order_number || '}'
)
SELECT so_order_number, so_state AS old_state, outcome,
       CASE WHEN stays THEN so_state WHEN sales OR ar THEN 'held' ELSE 'released' END AS new_state,
       CASE WHEN stays THEN so_held_for WHEN sales AND ar THEN 'both' WHEN sales THEN 'Sales'
            WHEN ar THEN 'AR' END AS held_for
FROM outcomes
