WITH issued(doc_kind, rl_line_id, doc_date, item_sk, quantity, condition, amount) AS (
    SELECT 'return_receipt', rl_line_id, max(received_date), rl_item_sk, sum(quantity), condition, NULL
    FROM (SELECT rl_line_id, rl_item_sk, unnest(receipts, recursive := true) FROM return_request_line)
    WHERE condition IS NOT NULL AND quantity > 0 GROUP BY rl_line_id, rl_item_sk, condition
    UNION ALL
    SELECT 'credit_note', rl_line_id, cn_issued_date, NULL, NULL, NULL, rl_quantity * rl_unit_price
    FROM return_request_line WHERE cn_issued_date IS NOT NULL
    UNION ALL
    SELECT 'refund_payment', rl_line_id, rp_paid_date, NULL, NULL, NULL, rl_quantity * rl_unit_price
    FROM return_request_line WHERE cn_issued_date IS NOT NULL AND rp_paid_date IS NOT NULL
    UNION ALL
    SELECT 'replacement_shipment', rl_line_id, rs_shipped_date,
           if(rl_way = 'exchange', rl_requested_variant_sk, rl_item_sk), rl_quantity, NULL, NULL
    FROM return_request_line WHERE rs_shipped_date IS NOT NULL
)
SELECT doc_kind, row_number() OVER (PARTITION BY doc_kind ORDER BY rl_line_id, condition) AS doc_no, rl_line_id,
       doc_date, item_sk, quantity::BIGINT AS quantity, condition, amount::DECIMAL(22, 2) AS amount
FROM issued
