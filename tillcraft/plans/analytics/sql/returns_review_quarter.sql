WITH receipt AS (SELECT rl_line_id, unnest(receipts, recursive := true) FROM return_request_line),
request AS (
    SELECT rl_request_number, bool_or(rl_state = 'received') AS is_received,
           bool_and(rl_state IN ('rejected', 'not_returned', 'closed')) AS is_closed
    FROM return_request_line GROUP BY ALL
)
SELECT rtrim(i_category, ' ') AS category, date_trunc('quarter', rr_requested_date)::DATE AS quarter_start,
       count(DISTINCT rl_request_number) AS requests,
       count(DISTINCT rl_request_number) FILTER (received_date IS NOT NULL) AS with_receipt,
       count(DISTINCT rl_request_number) FILTER (is_received) AS undecided,
       count(DISTINCT rl_request_number) FILTER (NOT is_closed) AS open_requests,
       sum(rl_quantity * rl_unit_price)::DECIMAL(22, 2) AS amount
FROM return_request_line JOIN item_dim ON i_item_sk = rl_item_sk
JOIN request USING (rl_request_number) LEFT JOIN receipt USING (rl_line_id)
GROUP BY ALL
