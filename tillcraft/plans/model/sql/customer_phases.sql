WITH totals AS (
    SELECT c_customer_sk,
           EXISTS (FROM sales_order WHERE so_customer_sk = c_customer_sk AND inv_status = 'open'
                   AND inv_due < DATE '2026-01-05') AS is_debtor,
           (SELECT sum(rl_quantity * rl_unit_price) FROM return_request_line
            WHERE rl_customer_sk = c_customer_sk AND rl_state <> 'rejected'
              AND rr_requested_date BETWEEN DATE '2025-01-05' AND DATE '2026-01-05')::DECIMAL(22, 2) AS returned,
           (SELECT sum(sl_ext_sales_price) FROM sales_line WHERE sl_customer_sk = c_customer_sk
              AND sl_sold_date BETWEEN DATE '2025-01-05' AND DATE '2026-01-05')::DECIMAL(22, 2) AS bought
    FROM customer_dim
)
SELECT *, returned::DOUBLE / nullif(bought, 0) AS return_share,
       ((returned - 0.40 * bought) * sign(bought) > 0) IS TRUE AS is_abusive
FROM totals
