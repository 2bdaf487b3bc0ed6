WITH verdicts AS (FROM run_ledger WHERE entry_type = 'verdict' AND subject IS NOT NULL AND route IS NOT NULL),
newest AS (
    SELECT recipe, subject, run_id, as_of FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY recipe, subject ORDER BY as_of DESC, run_id DESC) = 1
)
SELECT DISTINCT recipe, subject, route, run_id, newest.as_of
FROM verdicts JOIN newest USING (recipe, subject, run_id)
