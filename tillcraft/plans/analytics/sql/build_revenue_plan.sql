WITH cells AS (
    SELECT channel, rtrim(i_category, ' ') AS category, d_moy, coalesce(sum(ext_sales_price), 0) AS actual
    FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk LEFT JOIN item_dim ON i_item_sk = item_sk
    WHERE d_year = 2025
    GROUP BY ALL
),
based AS (
    SELECT *, CASE WHEN channel <> 'marketplace' THEN 'seed' WHEN d_moy <= 2 THEN 'pinned'
                   WHEN actual <= 0 THEN 'zero_base' ELSE 'spread' END AS basis,
           if(basis = 'spread', actual * 100, 0)::HUGEINT AS cents
    FROM cells
),
shared AS (
    SELECT *, sum(cents) OVER (PARTITION BY channel ORDER BY d_moy, category NULLS FIRST) AS through,
           sum(cents) OVER (PARTITION BY channel) AS all_cents,
           (SELECT (100 * (round(sum(actual)::DECIMAL(22, 2) * 1.105, 2)
                           - coalesce(sum(actual) FILTER (basis <> 'spread'), 0)))::HUGEINT
            FROM based WHERE channel = 'marketplace') AS rest
    FROM based
)
SELECT channel, category, d_moy, basis, actual::DECIMAL(22, 2) AS actual,
       if(basis = 'spread', (rest * through // all_cents - rest * (through - cents) // all_cents)::BIGINT * 0.01,
          actual)::DECIMAL(22, 2) AS plan,
       (plan - actual)::DECIMAL(22, 2) AS variance
FROM shared
