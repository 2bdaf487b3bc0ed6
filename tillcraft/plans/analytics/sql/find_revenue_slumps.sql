WITH dated AS (FROM sales_fact JOIN date_dim ON d_date_sk = sold_date_sk),
weekly AS (
    SELECT channel, NULL::BIGINT AS warehouse_sk, d_week_seq, sum(ext_sales_price) AS amount FROM dated GROUP BY ALL
    UNION ALL
    SELECT channel, warehouse_sk, d_week_seq, sum(ext_sales_price) FROM dated WHERE warehouse_sk NOTNULL GROUP BY ALL
),
stretches AS (
    SELECT unnest(range(d_week_seq - 51, d_week_seq - 15)) AS first_week FROM date_dim WHERE d_date = DATE '2026-01-05'
),
sums AS (
    SELECT channel, warehouse_sk, first_week, coalesce(sum(amount) FILTER (back = 0), 0)::DECIMAL(22, 2) AS revenue,
           (coalesce(sum(amount) FILTER (back > 0), 0)::DECIMAL(22, 2) * 0.25)::DECIMAL(24, 4) AS baseline
    FROM weekly, stretches, range(5) years(back)
    WHERE d_week_seq + 52 * back BETWEEN first_week AND first_week + 16
    GROUP BY ALL
)
SELECT channel, warehouse_sk,
       (SELECT min(d_date) FROM date_dim WHERE d_week_seq = first_week) AS first_day,
       (SELECT max(d_date) FROM date_dim WHERE d_week_seq = first_week + 16) AS last_day,
       revenue, baseline, (baseline - revenue)::DECIMAL(24, 4) AS shortfall,
       100 * (revenue - baseline)::DOUBLE / nullif(baseline, 0)::DOUBLE AS change_pct
FROM sums
WHERE baseline > revenue
QUALIFY row_number() OVER (PARTITION BY channel, warehouse_sk ORDER BY baseline - revenue DESC, first_week) = 1
