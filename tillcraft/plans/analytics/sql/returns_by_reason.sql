SELECT channel, d_year, rtrim(name, ' ') AS reason, count(*) AS return_lines,
       sum(return_quantity)::BIGINT AS return_qty, sum(return_amt)::DECIMAL(22, 2) AS return_amt
FROM returns_fact JOIN master_data ON kind = 'reason' AND sk = reason_sk
LEFT JOIN date_dim ON d_date_sk = returned_date_sk
GROUP BY ALL
