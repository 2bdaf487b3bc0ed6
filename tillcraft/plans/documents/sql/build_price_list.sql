WITH medians AS (
    SELECT sl_item_sk AS item_sk, sl_channel AS channel,
           list_sort(coalesce(list(sl_unit_price) FILTER (year(sl_sold_date) = 2024), list(sl_unit_price))) AS paid,
           paid[(len(paid) + 1) // 2] AS median
    FROM sales_line WHERE sl_unit_price > 0 GROUP BY 1, 2
)
SELECT item_sk, channel, DATE '2024-01-01' AS valid_from, NULL::DATE AS valid_to, median AS price FROM medians
UNION ALL
SELECT item_sk, channel, DATE '2023-01-01', DATE '2023-12-31', round(median * 0.97, 2)::DECIMAL(12, 2) FROM medians
