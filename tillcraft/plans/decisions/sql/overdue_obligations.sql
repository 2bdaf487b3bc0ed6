WITH live AS (FROM run_ledger WHERE entry_type = 'obligation' AND state IN ('open', 'overdue', 'reopened')),
workdays AS (SELECT d_date FROM date_dim WHERE isodow(d_date) <= 5 AND d_holiday IS DISTINCT FROM 'Y'),
measured AS (
    SELECT DISTINCT entry_id, subject, kind, due,
           (SELECT count(*) FROM workdays WHERE d_date > due AND d_date <= DATE '2026-01-05')::INT AS days_late
    FROM live
)
SELECT * FROM measured WHERE days_late > 1
