WITH RECURSIVE
days AS (SELECT n, DATE '2025-12-29' + n::INTEGER AS day FROM range(1, 11) runs(n)),
runs AS (
    SELECT n, day, (day + TIME '05:00') AT TIME ZONE 'UTC' AS run_at,
           ((SELECT d_date FROM date_dim WHERE isodow(d_date) <= 5 AND d_holiday IS DISTINCT FROM 'Y' AND d_date > day
             ORDER BY d_date LIMIT 1 OFFSET 1) + TIME '06:00') AT TIME ZONE 'Europe/Prague' AS due_at
    FROM days
),
cases AS (FROM sales_order JOIN days ON so_placed_date < day WHERE so_state IN ('placed', 'held')),
stock AS (
    SELECT * FROM inventory QUALIFY inv_date_sk = max(inv_date_sk) OVER (PARTITION BY inv_item_sk, inv_warehouse_sk)
),
agreed AS (SELECT c_customer_sk, unnest(agreed_prices, recursive := true) FROM customer_dim),
listed AS (SELECT i_item_sk, unnest(list_prices, recursive := true) FROM item_dim),
priced AS (
    SELECT *,
           coalesce((SELECT list(price) FROM agreed WHERE c_customer_sk = so_customer_sk AND item_sk = sl_item_sk
                     AND price IS NOT NULL AND so_placed_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')),
                    (SELECT list(price) FROM listed WHERE i_item_sk = sl_item_sk AND channel = so_channel
                     AND price IS NOT NULL AND so_placed_date BETWEEN valid_from AND coalesce(valid_to, 'infinity'))
           ) AS prices
    FROM sales_line JOIN sales_order ON so_order_number = sl_order_number
    WHERE so_state IN ('placed', 'held')
),
checked AS (
    SELECT so_order_number, day, sl_line_no, sl_quantity - coalesce(inv_quantity_on_hand, 0) AS missing,
           missing > 0 OR EXISTS (FROM master_data WHERE kind = 'outage' AND parent_sk = sl_warehouse_sk
                                  AND day BETWEEN valid_from AND coalesce(valid_to, 'infinity')) AS short,
           list_max(list_filter(prices, lambda price: abs(price - sl_unit_price) > 0.01)) AS wrong_price,
           prices IS NULL OR wrong_price IS NOT NULL AS mispriced
    FROM priced JOIN (SELECT DISTINCT so_order_number, day FROM cases) USING (so_order_number)
    LEFT JOIN stock ON inv_item_sk = sl_item_sk AND inv_warehouse_sk = sl_warehouse_sk
),
tallies AS (
    SELECT so_order_number, day, count(*) FILTER (short) AS shorts, count(*) FILTER (mispriced) AS prices
    FROM checked GROUP BY ALL
),
judged AS (
    SELECT c.*, coalesce(shorts, 0) AS n_short, coalesce(prices, 0) AS n_price,
           (SELECT count(*) FROM sales_order i
            WHERE i.so_customer_sk = c.so_customer_sk AND i.inv_status = 'open' AND i.inv_due < c.day) AS n_due
    FROM cases c LEFT JOIN tallies USING (so_order_number, day)
),
-- What would become of a confirmation that an order opened in a run.
fates AS (
    SELECT so_order_number, n, run_at, due_at, reply_id, coalesce(choice, 'lapsed') AS outcome,
           coalesce(replied_at, due_at, 'infinity') AS closed_at
    FROM cases JOIN runs USING (n)
    LEFT JOIN task_reply ON task = 'release' AND order_number = so_order_number AND choice IN ('approved', 'declined')
                        AND replied_at BETWEEN run_at AND coalesce(due_at, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY so_order_number, n ORDER BY replied_at, reply_id) = 1
),
walk(so_order_number, n, state, open_since) AS (
    SELECT so_order_number, 0::BIGINT, so_state, NULL::BIGINT FROM sales_order WHERE so_state IN ('placed', 'held')
    UNION ALL
    SELECT so_order_number, n, CASE WHEN verdict IN ('held', 'released') THEN verdict ELSE answered_state END,
           coalesce(still_open, CASE WHEN verdict = 'asks' THEN n END)
    FROM (
        SELECT w.so_order_number, r.n, coalesce(f.closed_at < r.run_at, false) AS closes,
               CASE WHEN NOT closes THEN w.state WHEN outcome = 'approved' THEN 'released' ELSE 'held' END
                   AS answered_state,
               CASE WHEN NOT closes THEN w.open_since END AS still_open,
               CASE WHEN answered_state = 'released' OR j.n IS NULL THEN NULL
                    WHEN n_short + n_price + n_due > 0 THEN 'held'
                    WHEN so_value > 50000 THEN 'asks' ELSE 'released' END AS verdict
        FROM walk w JOIN runs r ON r.n = w.n + 1
        LEFT JOIN fates f ON f.so_order_number = w.so_order_number AND f.n = w.open_since
        LEFT JOIN judged j ON j.so_order_number = w.so_order_number AND j.n = r.n
    )
)
SELECT f.so_order_number, run_at AS requested_at, due_at,
       CASE WHEN ended.open_since = f.n THEN 'open' ELSE outcome END AS outcome,
       CASE WHEN ended.open_since IS DISTINCT FROM f.n THEN reply_id END AS reply_id, ended.state AS order_state
FROM fates f
JOIN walk opened ON opened.so_order_number = f.so_order_number AND opened.n = f.n AND opened.open_since = f.n
JOIN walk ended ON ended.so_order_number = f.so_order_number AND ended.n = 10
