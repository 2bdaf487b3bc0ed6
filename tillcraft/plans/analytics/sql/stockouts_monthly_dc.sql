WITH days AS (
    SELECT sk, name, d_date, count(*) FILTER (inv_quantity_on_hand = 0) AS zeroes, count(*) AS positions
    FROM inventory JOIN date_dim ON d_date_sk = inv_date_sk
    JOIN master_data ON kind = 'warehouse' AND sk = inv_warehouse_sk
    GROUP BY ALL
)
SELECT sk AS warehouse_sk, date_trunc('month', d_date)::DATE AS month_start, name AS warehouse_name,
       count(*) FILTER (2 * zeroes >= positions) AS stockout_weeks, count(*) AS weeks,
       sum(zeroes)::BIGINT AS zero_rows, sum(positions)::BIGINT AS total_rows
FROM days
GROUP BY ALL
