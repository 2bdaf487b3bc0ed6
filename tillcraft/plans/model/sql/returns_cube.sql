SELECT channel, d_year AS year, rtrim(i_category, ' ') AS category, rtrim(name, ' ') AS reason,
       sum(return_amt)::DECIMAL(22, 2) AS return_amount, sum(return_quantity)::BIGINT AS quantity,
       count(*) AS line_count, count(DISTINCT order_number) AS order_count
FROM returns_fact LEFT JOIN date_dim ON d_date_sk = returned_date_sk LEFT JOIN item_dim ON i_item_sk = item_sk
LEFT JOIN master_data ON kind = 'reason' AND sk = reason_sk
GROUP BY ALL
