"""Rule-based decisions. A recipe selects candidates, joins supporting data and assigns routes with reasons.

A run publishes its verdicts, their actions and the resulting state transitions in one step, so retries are idempotent.
The next run against the same target reads the current source, overlaid with all changes from earlier runs.
"""
