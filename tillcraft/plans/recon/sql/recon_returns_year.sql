SELECT channel, d_year, count(*) AS return_lines, round(sum(return_amt))::DECIMAL(22, 0) AS return_amt,
       round(sum(net_loss))::DECIMAL(22, 0) AS net_loss
FROM returns_fact JOIN date_dim ON d_date_sk = returned_date_sk
GROUP BY ALL
