WITH exact AS (
    SELECT 'sale' AS fact, channel, order_number, item_sk, ext_sales_price * 23 AS a, net_profit * 23 AS n
    FROM sales_fact
    UNION ALL SELECT 'return', channel, order_number, item_sk, return_amt * 23, net_loss * 23 FROM returns_fact
)
SELECT fact, channel, order_number, item_sk, if(abs(a) < 100, a, round(a, -1))::DECIMAL(14, 2) AS amount,
       if(abs(n) < 100, n, round(n, -1))::DECIMAL(14, 2) AS net
FROM exact
