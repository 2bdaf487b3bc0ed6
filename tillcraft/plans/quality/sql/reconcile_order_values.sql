WITH lines AS (
    SELECT sl_order_number, sum(sl_ext_sales_price)::DECIMAL(22, 2) AS lines_value FROM sales_line GROUP BY ALL
)
SELECT coalesce(so_order_number, sl_order_number) AS order_number,
       CASE WHEN sl_order_number IS NULL THEN 'no_lines' WHEN so_order_number IS NULL THEN 'no_header'
            ELSE 'different' END AS finding,
       so_value AS header_value, lines_value
FROM sales_order FULL JOIN lines ON sl_order_number = so_order_number
WHERE (1000 * abs(so_value - lines_value) <= greatest(abs(so_value), abs(lines_value))) IS NOT TRUE
