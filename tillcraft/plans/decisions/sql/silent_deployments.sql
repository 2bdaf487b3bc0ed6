WITH scheduled AS (
    SELECT sk, code AS deployment, period_minutes,
           (SELECT max(written_at) FROM run_ledger r WHERE entry_type = 'run' AND r.deployment = code) AS last_run
    FROM master_data WHERE kind = 'deployment' AND period_minutes IS NOT NULL
)
SELECT * FROM scheduled
WHERE last_run IS NULL OR last_run < TIMESTAMPTZ '2026-01-05 12:00:00+00' - to_minutes(2 * period_minutes::BIGINT)
