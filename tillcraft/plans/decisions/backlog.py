"""Backfills for verdicts that were recorded but never applied, using the same rules as a live run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.dates import utc_date, utc_midnight
from tillcraft.functions.subjects import subject_key
from tillcraft.operators.joins import lookup
from tillcraft.plans.decisions.inbound import MONITOR_INBOUND
from tillcraft.plans.decisions.release import (
    ORDER,
    RELEASE_ORDER,
    TRANSITIONS_TABLE,
    transition_orders,
    latest_order_decisions,
)
from tillcraft.plans.decisions.return_effects import RETURN_LINE_KEY
from tillcraft.plans.decisions.returns import DECIDE_RETURN
from tillcraft.plans.decisions.settlement import SETTLE
from tillcraft.plans.ledger.actions import (
    OBLIGATION_ACTIONS,
    OUTBOX_TABLE,
    obligation_changes,
    plan_actions,
)
from tillcraft.plans.ledger.entries import (
    OBLIGATION_CHANGES_TABLE,
    current_obligations,
    obligations,
    verdicts,
    apply_obligation_changes,
)
from tillcraft.plans.model.terms import Policy
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target


def apply_order_transitions(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Apply the state transition from each order's latest release run and return every order's outcome.

    Publishes the state changes and appends applied transitions to ``order_transitions``. Invalid transitions are
    written to ``rejected_transitions`` unless their run was already applied. Verdicts that match no known order are
    written to ``unmatched_decisions``.
    """
    workspace = Workspace(spark, source, target)
    orders = workspace.world["sales_order"]
    history = verdicts(workspace.world).where(
        (F.col("recipe") == RELEASE_ORDER.name)
        & F.col("route").isin(*RELEASE_ORDER.reasons)
    )
    decisions = materialize(latest_order_decisions(history))

    step = workspace.step("order_transitions")
    transitions = transition_orders(
        step, workspace.world, decisions, only_pending=False
    )
    rejected = transitions.where("outcome = 'rejected'")
    if TRANSITIONS_TABLE in workspace.world:
        rejected = rejected.join(
            workspace.world[TRANSITIONS_TABLE], [ORDER, "run_id"], "left_anti"
        )
    step.replace(
        "rejected_transitions", rejected.select(ORDER, "run_id", "old_state", "wanted")
    )
    step.replace(
        "unmatched_decisions",
        lookup(decisions, orders.select(ORDER), ORDER, "left_anti").drop(ORDER),
    )
    step.publish()
    untouched = orders.join(decisions, ORDER, "left_anti")
    untouched = untouched.select(
        ORDER, "so_state", F.lit("untouched"), "so_state", "so_held_for"
    )
    return transitions.select(
        ORDER, "old_state", "outcome", "new_state", "held_for"
    ).union(untouched)


def plan_return_actions(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    policy: Policy = Policy(),
) -> DataFrame:
    """Append outbox actions for return decisions that have none yet, and return the actions of all return decisions.

    Due dates are calculated from the UTC date on which the verdict was first issued.
    """
    workspace = Workspace(spark, source, target)
    world = workspace.world
    verdict_key = ["run_id", "subject", "route"]
    is_return_recipe = F.col("recipe") == DECIDE_RETURN.name
    unplanned = (
        verdicts(world)
        .where(is_return_recipe)
        .groupBy("recipe", *verdict_key)
        .agg(F.min("as_of").alias("as_of"))
    )
    if OUTBOX_TABLE in world:
        unplanned = unplanned.join(
            world[OUTBOX_TABLE].where(is_return_recipe), verdict_key, "left_anti"
        )

    step = workspace.step("plan_return_actions")
    unplanned = unplanned.withColumns(
        {"day": utc_date("as_of"), RETURN_LINE_KEY: subject_key("line_id")}
    )
    unplanned = lookup(
        unplanned,
        world["return_request_line"].select(RETURN_LINE_KEY, "rl_customer_sk"),
        RETURN_LINE_KEY,
    )
    step.append(OUTBOX_TABLE, DECIDE_RETURN.plan(unplanned, world, policy))
    step.publish()
    return (
        workspace.world[OUTBOX_TABLE]
        .where(is_return_recipe)
        .select(*verdict_key, "action", "argument", "approver", "due")
    )


def update_obligations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
) -> DataFrame:
    """Fulfil, cancel and open obligations based on inbound monitoring and settlement verdicts.

    Due dates of new obligations are calculated from ``as_of``. Later runs read the change log. The merged
    ``obligations`` table, which is also returned, lists every obligation and how this run changed it.
    """
    workspace = Workspace(spark, source, target)
    world = workspace.world
    decisions = (
        verdicts(world)
        .where(F.col("recipe").isin(MONITOR_INBOUND.name, SETTLE.name))
        .groupBy("recipe", "subject", "route")
        .agg(F.max("run_id").alias("run_id"))
        .withColumns(
            {
                RETURN_LINE_KEY: subject_key("line_id"),
                "day": F.lit(as_of),
                "as_of": F.lit(utc_midnight(as_of)),
            }
        )
    )
    decisions = lookup(
        decisions,
        world["return_request_line"].select(RETURN_LINE_KEY, "rl_way"),
        RETURN_LINE_KEY,
    )
    action_rules = [
        rule
        for rule in (*MONITOR_INBOUND.actions, *SETTLE.actions)
        if rule.action in OBLIGATION_ACTIONS
    ]
    actions = materialize(
        plan_actions(decisions, action_rules, world, policy).drop("sentence")
    )

    step = workspace.step("update_obligations", as_of=as_of)
    step.append(
        OBLIGATION_CHANGES_TABLE,
        obligation_changes(current_obligations(world), actions),
    )
    step.replace(
        "obligations",
        apply_obligation_changes(
            obligations(world), step.added(OBLIGATION_CHANGES_TABLE)
        ),
    )
    step.publish()
    return workspace.world["obligations"].drop("written_at")
