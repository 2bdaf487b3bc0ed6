WITH verdicts AS (FROM run_ledger WHERE entry_type = 'verdict' AND subject IS NOT NULL AND route IS NOT NULL)
SELECT run_id, subject, route, entry_id, recipe, as_of, written_at, reason
FROM verdicts
QUALIFY row_number() OVER (PARTITION BY run_id, subject, route ORDER BY written_at DESC, entry_id DESC) = 1
