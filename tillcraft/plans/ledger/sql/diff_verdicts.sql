WITH verdicts AS (FROM run_ledger WHERE entry_type = 'verdict' AND subject IS NOT NULL AND route IS NOT NULL),
newest AS (
    SELECT DISTINCT recipe, subject, route, as_of < TIMESTAMPTZ '2025-12-29 00:00:00+00' AS expected
    FROM verdicts
    QUALIFY run_id = first_value(run_id) OVER (PARTITION BY expected, recipe, subject ORDER BY as_of DESC, run_id DESC)
),
sides AS (
    SELECT recipe, subject, string_agg(route, ',' ORDER BY route) FILTER (expected) AS expected_routes,
           string_agg(route, ',' ORDER BY route) FILTER (NOT expected) AS actual_routes
    FROM newest GROUP BY ALL
)
SELECT recipe, subject,
       CASE WHEN actual_routes IS NULL THEN 'missing' WHEN expected_routes IS NULL THEN 'extra'
            ELSE 'different' END AS finding,
       expected_routes, actual_routes
FROM sides
WHERE expected_routes IS DISTINCT FROM actual_routes
