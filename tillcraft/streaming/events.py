"""Event ingestion: validate and deduplicate raw events, and store them partitioned by month."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.dates import local_date
from tillcraft.functions.events import (
    EVENT_KINDS_BY_KEY_FIELD,
    validation_errors,
    parse_event_fields,
)
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import first_true_condition
from tillcraft.plans.decisions.dockets import EventRuns
from tillcraft.plans.decisions.focus import prune_to_keys
from tillcraft.settings import BUSINESS_ZONE
from tillcraft.sources.scratch import materialize
from tillcraft.sources.timers import TimerStore
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target, World
from tillcraft.streaming.runner import TriggerConfig, run_stream

EVENT_DEDUP_KEY = ["kind", "event_key", "event_time"]
ALL_EVENT_KINDS = tuple(
    kind for kinds in EVENT_KINDS_BY_KEY_FIELD.values() for kind in kinds
)


@dataclass(frozen=True)
class IngestedBatch:
    """The result of ingesting one micro-batch.

    ``events`` holds the new events appended to ``table``, and ``rejected`` the invalid rows with their reason.
    ``before`` is the catalog before the append. ``first_day`` and ``last_day`` bound the batch in epoch days.
    ``clock`` is the event-time clock: the time of the latest valid event of any kind so far, in epoch seconds.
    """

    events: DataFrame
    table: str
    before: World
    rejected: DataFrame
    first_day: int
    last_day: int
    clock: int | None

    def docket(self, kind: str) -> EventRuns:
        """Return one run for each new event of the given kind."""
        return EventRuns(
            self.events.where(F.col("kind") == kind), self.first_day, self.last_day
        )

    def histories(self, timers: TimerStore) -> DataFrame:
        """Return the full event history of each key that has a new event or a newly expired timer."""
        if self.table not in self.before:
            return self.events
        keys = (
            self.events.select("event_key")
            .union(timers.waiting(self.before, self.clock or 0))
            .distinct()
        )
        existing = prune_to_keys(self.before, keys, self.table, "event_key")[self.table]
        # Materialize so that the planner sees how small the result is and can avoid a shuffle in downstream joins.
        return self.events.unionByName(
            materialize(lookup(existing, keys, "event_key", "left_semi"))
        )

    @property
    def now(self) -> datetime:
        """The event-time clock as a UTC datetime, or the Unix epoch until a valid event arrives."""
        return datetime.fromtimestamp(self.clock or 0, UTC)

    def has_passed(self, timestamp: Column) -> Column:
        """Check whether the event-time clock is strictly past ``timestamp``."""
        return F.unix_seconds(timestamp) < F.lit(self.clock)


def append_new_events(
    step: Step, batch_df: DataFrame, table: str, kinds: Sequence[str]
) -> IngestedBatch:
    """Append the batch's valid events of the given kinds to a table, skipping duplicates.

    Events are deduplicated on kind, key and timestamp. The table is partitioned by month, and only the batch's months
    are checked for duplicates, so memory does not grow with history and events may arrive arbitrarily late.
    """
    world, clock_mark = step.world, f"{table}_clock"
    parsed, metrics = _parse_batch(batch_df)
    events = (
        parsed.where(F.col("rejected").isNull() & F.col("kind").isin(*kinds))
        .drop("rejected")
        .distinct()
    )
    if table in world:
        existing = prune_to_keys(world, events.select("event_key"), table, "event_key")[
            table
        ]
        events = events.join(
            existing.where(F.col("event_month").isin(metrics["months"])),
            EVENT_DEDUP_KEY,
            "left_anti",
        )
    step.append(
        table, events.sortWithinPartitions("event_month", "event_time"), "event_month"
    )
    previous_clock = world.marks.get(clock_mark)
    clock = max(
        (ts for ts in (previous_clock, metrics["newest"]) if ts is not None),
        default=None,
    )
    step.mark(**{clock_mark: clock})
    rejected = parsed.where(F.col("rejected").isNotNull()).select("rejected.*")
    day_range = metrics["first_day"] or 0, metrics["last_day"] or 0
    return IngestedBatch(step.added(table), table, world, rejected, *day_range, clock)


def stream_ingest_events(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write deduplicated valid events to ``events``, and invalid rows to ``event_quarantine`` with their reason."""
    workspace = Workspace(spark, source, target)

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        step.append(
            "event_quarantine",
            append_new_events(step, batch_df, "events", ALL_EVENT_KINDS).rejected,
        )

    run_stream(workspace, "ingest", "event_feed", process_batch, pace)
    return read_events(spark, workspace.world)


def read_events(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    day: date | None = None,
) -> DataFrame:
    """Read ingested events from ``start`` through ``end``, or for one local ``day``, with partition pruning by month."""
    events = World.open(spark, source)["events"]
    month = F.col("event_month")
    event_time = F.col("event_time")
    if day is not None:
        events = events.where(
            (month == _month_key(F.lit(day))) & (F.col("event_day") == F.lit(day))
        )
    if start is not None:
        events = events.where(
            (month >= _month_key(local_date(F.lit(start), BUSINESS_ZONE)))
            & (event_time >= F.lit(start))
        )
    if end is not None:
        events = events.where(
            (month <= _month_key(local_date(F.lit(end), BUSINESS_ZONE)))
            & (event_time <= F.lit(end))
        )
    return events.select(*EVENT_DEDUP_KEY)


def _parse_batch(batch_df: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    """Parse a batch and collect its event-time metrics in one pass. Invalid rows are kept in full in ``rejected``."""
    validated = batch_df.withColumns(parse_event_fields()).withColumn(
        "reason", first_true_condition(validation_errors())
    )
    is_valid = F.col("reason").isNull()
    parsed = validated.select(
        "kind",
        "event_key",
        F.when(is_valid, F.col("event_time")).alias("event_time"),
        F.when(is_valid, local_date("event_time", BUSINESS_ZONE)).alias("event_day"),
        F.when(~is_valid, F.struct(*batch_df.columns, "reason")).alias("rejected"),
    )
    observation = Observation()
    observed = parsed.withColumn("event_month", _month_key(F.col("event_day"))).observe(
        observation,
        F.min(F.unix_date("event_day")).alias("first_day"),
        F.max(F.unix_date("event_day")).alias("last_day"),
        F.max(F.unix_seconds("event_time")).alias("newest"),
        F.collect_set("event_month").alias("months"),
    )
    return materialize(observed), observation.get


def _month_key(day: Column) -> Column:
    return F.year(day) * 100 + F.month(day)
