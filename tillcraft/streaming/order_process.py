"""Closed-loop order release, including the confirmations required for large orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.functions.numbers import holds
from tillcraft.operators.joins import lookup
from tillcraft.operators.ranking import latest_per_group
from tillcraft.plans.decisions.confirmations import close_confirmations
from tillcraft.plans.decisions.release import (
    ORDER,
    RELEASE_ORDER,
    open_invoices,
    pending_orders,
)
from tillcraft.plans.ledger.entries import local_verdicts
from tillcraft.plans.model.stock import with_outages
from tillcraft.plans.model.terms import Policy
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target, World
from tillcraft.streaming.agenda import Agenda, turn, without_due_days
from tillcraft.streaming.events import append_new_events
from tillcraft.streaming.runner import TriggerConfig, run_stream

EVENTS_TABLE = "order_process_events"


def order_process_end_to_end(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    policy: Policy = Policy(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Release or hold orders as they are placed, re-evaluate open orders daily, and process confirmations.

    A verdict is recorded when an order's routes change. A verdict that requires confirmation opens one and excludes
    the order from further evaluation, so the manager is asked only once. The first answer within two working days
    decides: a reply in ``task_reply``, or an answer event, which approves unless a reply with the same timestamp
    declines. Declined or unanswered orders are held for Sales. Confirmations opened by batch runs close the same way.

    For a time-ordered feed, states, verdicts and the outbox are independent of batch boundaries. Each batch writes
    only its changes. Returns every order's initial and current state, and whom it is held for.
    """
    workspace = Workspace(spark, source, target)

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        ingested = append_new_events(
            step, batch_df, EVENTS_TABLE, ["order_placed", "approval_answered"]
        )
        schedule = Agenda.begin(step, ingested, "orders_caught_up_on")
        _evaluate_orders(step, schedule, policy)
        close_confirmations(step, ingested.now, policy, EVENTS_TABLE)

    run_stream(workspace, "order_process", "event_feed", process_batch, pace)
    initial_states = workspace.origin["sales_order"].select(
        ORDER, F.col("so_state").alias("first_state")
    )
    current_states = (
        workspace.world["sales_order"]
        .select(ORDER, "so_state", "so_held_for")
        .toDF(ORDER, "state", "held_for")
    )
    return initial_states.join(current_states, ORDER)


def _evaluate_orders(step: Step, schedule: Agenda, policy: Policy) -> None:
    world = schedule.world_for(step.world, "order_placed", RELEASE_ORDER)
    routes = F.sort_array(F.collect_set("route"))
    orders = pending_orders(world).select(
        ORDER, "so_customer_sk", F.col("so_placed_date").alias("created")
    )
    prior_verdicts = local_verdicts(world, [RELEASE_ORDER.name], ORDER).join(
        orders, ORDER, "left_semi"
    )
    prior_verdicts = latest_per_group(
        prior_verdicts.groupBy(ORDER, turn().alias("after")).agg(
            routes.alias("standing")
        ),
        [ORDER],
        ["after"],
    )
    orders = orders.join(prior_verdicts, ORDER, "left").where(
        ~holds(F.array_contains("standing", "release_confirmed"))
    )
    orders = materialize(
        _with_due_days(materialize(orders), world)
        if schedule.catches_up
        else without_due_days(orders)
    )
    if not (
        runs := schedule.docket(
            "order_placed", orders.withColumnRenamed(ORDER, "event_key")
        )
    ):
        return

    def filter_changed_verdicts(verdicts: DataFrame) -> DataFrame:
        # All runs on a day give the same result, so the window needs one row per order and day, not one per event.
        daily_routes = verdicts.groupBy(ORDER, "day").agg(
            routes.alias("routes"), F.min_by("run_id", turn()).alias("run_id")
        )
        prior_days_window = (
            Window.partitionBy(ORDER)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_unchanged = F.col("routes") == F.coalesce(
            F.last("routes").over(prior_days_window), "standing"
        )
        has_prior_release = F.bool_or(
            F.col("routes")[0].isin("release", "release_confirmed")
        ).over(prior_days_window)
        daily_routes = daily_routes.join(orders, ORDER).withColumn(
            "is_new", ~holds(is_unchanged | has_prior_release)
        )
        return verdicts.join(
            daily_routes.where("is_new"), [ORDER, "run_id"], "left_semi"
        ).select(verdicts.columns)

    RELEASE_ORDER.apply(
        step,
        runs,
        policy,
        lambda verdicts: filter_changed_verdicts(materialize(verdicts)),
    )


def _with_due_days(orders: DataFrame, world: World) -> DataFrame:
    """Add ``due_days``: when an outage starts or is over at an order's warehouses, or its customer becomes overdue."""
    warehouses = world["sales_line"].select(
        F.col("sl_order_number").alias(ORDER), "sl_warehouse_sk"
    )
    warehouses = with_outages(
        lookup(warehouses, orders, ORDER, "left_semi").distinct(),
        world,
        "sl_warehouse_sk",
    )
    outage_boundaries = warehouses.select(ORDER, F.inline("outages")).groupBy(ORDER)
    outage_boundaries = outage_boundaries.agg(
        F.concat(
            F.collect_set("valid_from"), F.collect_set(F.date_add("valid_to", 1))
        ).alias("edges")
    )
    overdue_dates = (
        open_invoices(world)
        .groupBy("so_customer_sk")
        .agg(F.date_add(F.min("inv_due"), 1).alias("behind_from"))
    )
    due_days = F.coalesce(
        F.array_append("edges", F.col("behind_from")), F.array("behind_from")
    )
    enriched = lookup(
        orders.join(outage_boundaries, ORDER, "left"), overdue_dates, "so_customer_sk"
    )
    return enriched.select(*orders.columns, due_days.alias("due_days"))
