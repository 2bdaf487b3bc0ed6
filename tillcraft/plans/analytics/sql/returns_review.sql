WITH receipt AS (SELECT rl_line_id, unnest(receipts, recursive := true) FROM return_request_line)
SELECT rl_request_number AS request_number, rl_line_id AS line_id, rr_requested_date AS requested,
       rtrim(i_category, ' ') AS category, rl_state AS line_state,
       (rl_quantity * rl_unit_price)::DECIMAL(22, 2) AS amount, receipt_id, received_date AS received
FROM return_request_line JOIN item_dim ON i_item_sk = rl_item_sk LEFT JOIN receipt USING (rl_line_id)
