SELECT so_order_number,
       (SELECT coalesce(max(inv_invoice_id), 0) FROM sales_order)
           + row_number() OVER (ORDER BY so_order_number) AS invoice_id,
       so_customer_sk AS customer_sk, coalesce(so_delivered_date, so_placed_date) AS issued, issued + 14 AS due,
       so_value AS amount
FROM sales_order
WHERE so_state = 'released' AND inv_invoice_id IS NULL
