"""Structured Streaming jobs over file sources.

Results must not depend on arrival order, batch boundaries or restarts, and events can arrive days late. The jobs
therefore use no watermark, which would drop late events, and store their state in tables in the target folder, which
every micro-batch updates in one step. Each job takes ``(spark, source, target)``, processes all available files and
returns its current result; with ``pace=TriggerConfig(every="1 minute")`` it keeps running.
"""
