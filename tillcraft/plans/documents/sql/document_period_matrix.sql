WITH steps(flow, earlier, later, money) AS (
    SELECT 'invoice', so_placed_date, inv_issued, inv_amount FROM sales_order WHERE inv_invoice_id IS NOT NULL
    UNION ALL
    SELECT 'refund', cn_issued_date, rp_paid_date, rp_amount FROM return_request_line
    WHERE cn_credit_note_id IS NOT NULL AND rp_payment_id IS NOT NULL
)
SELECT flow, date_trunc('quarter', earlier)::DATE AS from_quarter, date_trunc('quarter', later)::DATE AS to_quarter,
       count(*) AS documents, sum(money)::DECIMAL(22, 2) AS amount
FROM steps
GROUP BY ALL
