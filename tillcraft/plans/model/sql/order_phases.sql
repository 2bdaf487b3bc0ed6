SELECT so_order_number, so_state = 'placed' AS is_placed, so_state = 'held' AS is_held,
       so_state IN ('placed', 'held') AS is_pending,
       so_placed_date <= DATE '2026-01-05' AND (so_delivered_date <= DATE '2026-01-05') IS NOT TRUE AS is_open,
       so_value > 1000000 AS is_large, (inv_amount - inv_paid)::DECIMAL(13, 2) AS open_amount,
       (inv_status = 'open') IS TRUE AS invoice_open, (inv_status = 'paid') IS TRUE AS invoice_paid,
       (inv_status = 'open' AND inv_due < DATE '2026-01-05') IS TRUE AS invoice_overdue,
       (inv_paid > 0 AND inv_paid < inv_amount) IS TRUE AS invoice_partly_paid
FROM sales_order
