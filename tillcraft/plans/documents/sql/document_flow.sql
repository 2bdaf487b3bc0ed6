WITH links(pred_kind, pred_id, succ_kind, succ_id) AS (
    SELECT 'order', rr_order_number, 'return_request', rl_request_number FROM return_request_line
    UNION SELECT 'return_request', rl_request_number, 'return_receipt', unnest(receipts).receipt_id
          FROM return_request_line
    UNION SELECT 'return_request', rl_request_number, 'credit_note', cn_credit_note_id FROM return_request_line
    UNION SELECT 'return_request', rl_request_number, 'replacement_shipment', rs_shipment_id FROM return_request_line
    UNION SELECT 'credit_note', cn_credit_note_id, 'refund_payment', rp_payment_id FROM return_request_line
)
SELECT * FROM links WHERE pred_id IS NOT NULL AND succ_id IS NOT NULL
