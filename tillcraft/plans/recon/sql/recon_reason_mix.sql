SELECT channel, rtrim(name, ' ') AS reason, count(*) AS return_lines,
       round(sum(return_amt))::DECIMAL(22, 0) AS return_amt, round(sum(net_loss))::DECIMAL(22, 0) AS net_loss
FROM returns_fact JOIN master_data ON kind = 'reason' AND sk = reason_sk
GROUP BY ALL
