"""Track the state of each return line from its request to its final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.dates import SECONDS_PER_DAY
from tillcraft.functions.events import EVENT_KINDS_BY_KEY_FIELD
from tillcraft.operators.joins import lookup
from tillcraft.operators.ranking import latest_per_group
from tillcraft.operators.stacking import first_true_condition
from tillcraft.plans.decisions.focus import prune_to_keys
from tillcraft.plans.decisions.return_effects import RETURN_LINE_KEY, RETURN_LINES_TABLE
from tillcraft.plans.model.terms import (
    RETURNLESS_RESOLUTIONS,
    REFUND_RESOLUTIONS,
    RETURN_REQUIRED_RESOLUTIONS,
    Policy,
    received_quantity,
)
from tillcraft.sources.scratch import materialize
from tillcraft.sources.timers import TimerStore
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target
from tillcraft.streaming.events import IngestedBatch, append_new_events
from tillcraft.streaming.runner import TriggerConfig, run_stream

# One row per line for each batch that affected it. The row with the highest ``batch_no`` is the current state.
STATE_HISTORY_TABLE = "return_state_history"
GOODS_TIMERS = TimerStore("goods_timers")


def stream_return_lifecycle(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    policy: Policy = Policy(),
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Update :data:`STATE_HISTORY_TABLE` as events arrive, and return the current state of each started line.

    A line's milestones are recomputed from its full history on each new event, so a late event corrects the state,
    even after a timeout. Timers fire on event time. A batch does not read previous state, only the timers for the
    days that it advances through and the lines and events of the affected keys.
    """
    workspace = Workspace(spark, source, target)

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        world = step.world
        ingested = append_new_events(
            step, batch_df, "lifecycle_events", EVENT_KINDS_BY_KEY_FIELD["line_id"]
        )
        events = ingested.histories(GOODS_TIMERS)
        lines = prune_to_keys(
            world,
            events.select("event_key").distinct(),
            RETURN_LINES_TABLE,
            RETURN_LINE_KEY,
        )[RETURN_LINES_TABLE]
        step.supersede(
            STATE_HISTORY_TABLE,
            _with_state(compute_milestones(events, lines, policy), ingested),
            "batch_no",
        )
        GOODS_TIMERS.set(
            step,
            world,
            step.added(STATE_HISTORY_TABLE)
            .where("state = 'awaiting_goods'")
            .select(RETURN_LINE_KEY, "goods_due"),
        )
        GOODS_TIMERS.advance(step, world, ingested.clock)

    run_stream(workspace, "lifecycle", "event_feed", process_batch, pace)
    return latest_per_group(
        workspace.world[STATE_HISTORY_TABLE], [RETURN_LINE_KEY], ["batch_no"]
    ).select(RETURN_LINE_KEY, "started_at", "state", "changed_at")


def compute_milestones(
    events: DataFrame, lines: DataFrame, policy: Policy
) -> DataFrame:
    """Compute each line's start time, goods deadline, settlement start time and close time.

    Each milestone is the earliest qualifying event after the previous one. Minimums use map-side partial aggregation,
    so a line's events are never collected or sorted in a single task.
    """
    kind = F.col("kind")
    event_day = F.col("event_day")
    event_time = F.col("event_time")
    resolution = F.col("rl_way")
    returned_quantity = received_quantity(
        lambda receipt: (receipt["condition"] == "ok")
        & (receipt["received_date"] <= event_day)
    )
    settled_on = F.when(
        resolution.isin(*REFUND_RESOLUTIONS), F.col("rp_paid_date")
    ).otherwise(F.col("rs_shipped_date"))
    is_qualifying = (
        (kind == "line_received")
        | (
            (kind == "receipt_posted")
            & resolution.isin(*RETURN_REQUIRED_RESOLUTIONS)
            & (returned_quantity >= F.col("rl_quantity"))
        )
        | ((kind == "settlement_posted") & (settled_on <= event_day))
    )
    line_events = lookup(
        events.withColumnRenamed("event_key", RETURN_LINE_KEY),
        lines,
        RETURN_LINE_KEY,
        "inner",
    )
    qualifying_events = materialize(
        line_events.where(is_qualifying).select(
            RETURN_LINE_KEY, "kind", "event_time", "rl_way"
        )
    )

    expiry = F.timestamp_seconds(
        F.unix_seconds("started_at") + policy.expiry_days * SECONDS_PER_DAY
    )
    goods_due = F.when(resolution.isin(*RETURN_REQUIRED_RESOLUTIONS), expiry)
    start_times = (
        qualifying_events.where(kind == "line_received")
        .groupBy(RETURN_LINE_KEY)
        .agg(F.min(event_time).alias("started_at"))
    )
    started = lookup(
        qualifying_events, start_times, RETURN_LINE_KEY, "inner"
    ).withColumn("goods_due", goods_due)

    is_after_start = event_time > F.col("started_at")
    goods_received_at = F.when(
        (kind == "receipt_posted")
        & is_after_start
        & (event_time <= F.col("goods_due")),
        event_time,
    )
    settling_at = F.min(
        F.when(resolution.isin(*RETURNLESS_RESOLUTIONS), F.col("started_at")).otherwise(
            goods_received_at
        )
    )
    settling = started.groupBy(RETURN_LINE_KEY, "started_at", "goods_due").agg(
        settling_at.alias("settling_at")
    )

    is_closing_event = (
        (kind == "settlement_posted")
        & is_after_start
        & (event_time >= F.col("settling_at"))
    )
    closed_at = F.min(F.when(is_closing_event, event_time)).alias("closed_at")
    return (
        lookup(qualifying_events, settling, RETURN_LINE_KEY, "inner")
        .groupBy(settling.columns)
        .agg(closed_at)
    )


def _with_state(lines: DataFrame, ingested: IngestedBatch) -> DataFrame:
    expired_at = F.when(ingested.has_passed(F.col("goods_due")), F.col("goods_due"))
    state_timestamps = {
        "closed": F.col("closed_at"),
        "settling": F.col("settling_at"),
        "not_returned": expired_at,
        "awaiting_goods": F.when(F.col("goods_due").isNotNull(), F.col("started_at")),
        "undecided": F.col("started_at"),
    }
    state = first_true_condition(
        {name: entered_at.isNotNull() for name, entered_at in state_timestamps.items()}
    )
    return lines.withColumns(
        {"state": state, "changed_at": F.coalesce(*state_timestamps.values())}
    )
