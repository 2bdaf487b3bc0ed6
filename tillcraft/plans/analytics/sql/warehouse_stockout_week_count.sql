WITH weeks AS (
    SELECT name AS warehouse, d.d_year, d.d_week_seq - new_year.d_week_seq + 1 AS week,
           2 * count(*) FILTER (inv_quantity_on_hand = 0) >= count(*) AS dry
    FROM inventory JOIN date_dim d ON d.d_date_sk = inv_date_sk
    JOIN date_dim new_year ON new_year.d_date = make_date(d.d_year, 1, 1)
    JOIN master_data ON kind = 'warehouse' AND sk = inv_warehouse_sk
    GROUP BY 1, 2, 3
)
SELECT warehouse, d_year, count(*) FILTER (dry) AS stockout_weeks, min(week) FILTER (dry) AS first_week,
       max(week) FILTER (dry) AS last_week
FROM weeks
GROUP BY ALL
