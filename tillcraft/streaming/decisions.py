"""Streaming jobs that run the batch recipes for each event's key as of the event date.

Each micro-batch is evaluated in one plan, however many events and days it contains. These jobs record verdicts and
actions but do not modify the order system's tables, so an event's verdict does not depend on other events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import union_by_name, union_with_label
from tillcraft.plans.decisions.inbound import MONITOR_INBOUND, lines_awaiting_goods
from tillcraft.plans.decisions.recipe import Recipe
from tillcraft.plans.decisions.release import ORDER, RELEASE_ORDER
from tillcraft.plans.decisions.return_effects import RETURN_LINE_KEY
from tillcraft.plans.decisions.returns import DECIDE_RETURN
from tillcraft.plans.decisions.settlement import SETTLE, lines_awaiting_settlement
from tillcraft.plans.ledger.entries import verdict_table
from tillcraft.plans.model.terms import Policy
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target
from tillcraft.streaming.events import append_new_events
from tillcraft.streaming.runner import TriggerConfig, run_stream


def stream_release_on_placement(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    policy: Policy = Policy(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Evaluate each placed or held order when its placement event arrives. Returns one row per event and route."""
    verdicts = _run_decision_stream(
        Workspace(spark, source, target), "order_placed", RELEASE_ORDER, policy, pace
    )
    return verdicts.select(ORDER, "event_time", "route", "n_short", "n_price", "n_due")


def stream_decide_on_request(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    policy: Policy = Policy(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Route each received return line when its request event arrives. Returns one row per evaluated event."""
    verdicts = _run_decision_stream(
        Workspace(spark, source, target), "line_received", DECIDE_RETURN, policy, pace
    )
    return verdicts.select(
        RETURN_LINE_KEY, "event_time", "route", "share", "request_value"
    )


def stream_follow_up_on_documents(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    policy: Policy = Policy(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Re-evaluate a return line whenever a receipt or a settlement document is posted for it.

    ``unexpected_events`` counts, per kind and day, the events that match no pending line. Returns one row per event
    and route, with the number of ``days`` that the line has been open or late.
    """
    workspace = Workspace(spark, source, target)

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        world = step.world
        ingested = append_new_events(
            step, batch_df, "follow_up_events", ["receipt_posted", "settlement_posted"]
        )
        receipt_runs = ingested.docket("receipt_posted")
        settlement_runs = ingested.docket("settlement_posted")
        MONITOR_INBOUND.record(step, world, receipt_runs, policy)
        SETTLE.record(step, world, settlement_runs, policy)

        pending_lines = {
            "receipt_posted": lines_awaiting_goods(world, receipt_runs).select(
                RETURN_LINE_KEY
            ),
            "settlement_posted": lines_awaiting_settlement(
                world, settlement_runs
            ).select(RETURN_LINE_KEY),
        }
        expected = union_with_label("kind", pending_lines).withColumnRenamed(
            RETURN_LINE_KEY, "event_key"
        )
        unexpected = lookup(
            ingested.events, expected, ["kind", "event_key"], "left_anti"
        )
        step.append(
            "unexpected_events",
            unexpected.groupBy("kind", "event_day").agg(F.count("*").alias("events")),
        )

    run_stream(workspace, "follow_up", "event_feed", process_batch, pace)
    inbound = _get_stream_verdicts(
        workspace, "receipt_posted", MONITOR_INBOUND
    ).withColumnRenamed("days_open", "days")
    settlement = _get_stream_verdicts(
        workspace, "settlement_posted", SETTLE
    ).withColumnRenamed("max_late", "days")
    return union_by_name([inbound, settlement]).select(
        "recipe", RETURN_LINE_KEY, "event_time", "route", "days"
    )


def _run_decision_stream(
    workspace: Workspace, kind: str, recipe: Recipe, policy: Policy, pace: TriggerConfig
) -> DataFrame:
    def process_batch(step: Step, batch_df: DataFrame) -> None:
        ingested = append_new_events(step, batch_df, f"{kind}_events", [kind])
        recipe.record(step, step.world, ingested.docket(kind), policy)

    run_stream(workspace, f"on_{kind}", "event_feed", process_batch, pace)
    return _get_stream_verdicts(workspace, kind, recipe)


def _get_stream_verdicts(workspace: Workspace, kind: str, recipe: Recipe) -> DataFrame:
    """Return the verdicts triggered by one event kind from a recipe's history, which batch runs also append to."""
    history = workspace.world[verdict_table(recipe.name)]
    return history.where(F.col("trigger") == kind).withColumnRenamed(
        "as_of", "event_time"
    )
