SELECT rl_request_number,
       CASE WHEN count(*) FILTER (rl_state = 'received') > 0 THEN 'received'
            WHEN count(*) FILTER (rl_state IN ('rejected', 'not_returned', 'closed')) = count(*) THEN 'closed'
            ELSE 'decided' END AS request_state,
       count(*) AS line_count, sum(rl_quantity * rl_unit_price)::DECIMAL(22, 2) AS request_value
FROM return_request_line
GROUP BY rl_request_number
