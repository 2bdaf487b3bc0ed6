SELECT rtrim(i_category, ' ') AS category, date_trunc('month', rr_requested_date)::DATE AS month_start,
       count(DISTINCT rl_request_number) AS requests, count(*) AS line_count, sum(rl_quantity)::BIGINT AS units,
       sum(rl_quantity * rl_unit_price)::DECIMAL(22, 2) AS amount,
       count(*) FILTER (rl_state NOT IN ('closed', 'rejected')) AS open_lines
FROM return_request_line JOIN item_dim ON i_item_sk = rl_item_sk
GROUP BY ALL
