SELECT name AS warehouse, d_year, (d_moy + 5) // 6 AS half, count(*) AS return_lines,
       count(*) FILTER (reason_sk = 3) AS reason_lines, 100 * reason_lines / return_lines AS reason_pct
FROM returns_fact JOIN date_dim ON d_date_sk = returned_date_sk
JOIN master_data ON kind = 'warehouse' AND sk = warehouse_sk
WHERE channel = 'marketplace'
GROUP BY 1, 2, 3
