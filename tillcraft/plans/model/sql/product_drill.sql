WITH paths AS (
    SELECT i_item_sk AS item_sk, depth::INT AS depth,
           if(depth >= 1, rtrim(i_category, ' '), NULL) AS category,
           if(depth >= 2, rtrim(i_class, ' '), NULL) AS item_class,
           if(depth >= 3, rtrim(i_brand, ' '), NULL) AS brand,
           if(depth >= 4, rtrim(i_manufact, ' '), NULL) AS manufacturer,
           if(depth >= 5, rtrim(i_item_id, ' '), NULL) AS item_id
    FROM (SELECT *, unnest(range(6)) AS depth FROM item_dim)
),
facts AS (
    SELECT item_sk, channel || ':' || order_number AS sale, quantity, ext_sales_price FROM sales_fact
    UNION ALL BY NAME SELECT item_sk, return_amt FROM returns_fact
)
SELECT depth, category, item_class, brand, manufacturer, item_id, sum(ext_sales_price)::DECIMAL(22, 2) AS revenue,
       sum(quantity)::BIGINT AS quantity, count(sale) AS line_count, count(DISTINCT sale) AS order_count,
       sum(return_amt)::DECIMAL(22, 2) AS return_amount
FROM facts JOIN paths USING (item_sk)
GROUP BY ALL
