"""Run the daily decision jobs and build the outbox of resulting messages."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators.stacking import first_true_condition, union_with_label
from tillcraft.plans.decisions.inbound import MONITOR_INBOUND
from tillcraft.plans.decisions.recipe import OUTBOX_PLANNED_AHEAD
from tillcraft.plans.decisions.release import RELEASE_ORDER
from tillcraft.plans.decisions.reorder import REORDER
from tillcraft.plans.decisions.returns import DECIDE_RETURN
from tillcraft.plans.decisions.settlement import SETTLE
from tillcraft.plans.decisions.winback import WINBACK
from tillcraft.plans.ledger.actions import EMAIL_ACTIONS, OUTBOX_TABLE
from tillcraft.plans.model.terms import Policy
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target

# Recipes keyed by job name. Daily jobs run in this order.
DAILY_JOBS = {
    "release_orders": RELEASE_ORDER,
    "decide_returns": DECIDE_RETURN,
    "monitor_inbound": MONITOR_INBOUND,
    "settle_returns": SETTLE,
    "winback_offers": WINBACK,
}
ALL_JOBS = {**DAILY_JOBS, "reorder_proposals": REORDER}


def decide_day(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    day: date = BUSINESS_DATE,
    policy: Policy = Policy(),
) -> DataFrame:
    """Run a day's order, return and win-back decisions, and return each job's subjects with their routes.

    Run this daily against the same target. Each job reads the current source, including new rows, merged with the state
    transitions, obligations, reminders and emails from all earlier runs. Jobs are published separately, so a retry
    resumes where it stopped without writing duplicates.
    """
    workspace = Workspace(spark, source, target)
    routes_by_job = {
        job: recipe.run(workspace, day, policy).select(
            F.col(recipe.key).alias("subject_key"), "route"
        )
        for job, recipe in DAILY_JOBS.items()
    }
    return union_with_label("job", routes_by_job).select(
        F.lit(day).alias("run_date"), "*"
    )


def build_outbox(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
) -> DataFrame:
    """Write the notifications, emails and tasks of all six recipes to the outbox, with recipients and due dates.

    Each recipe is evaluated against the current tables; no state transitions are applied and nothing is sent. An email
    to an unknown customer stays in the outbox with a null recipient. Messages already written by the day's runs are
    skipped, as are tasks still open from an earlier day.
    """
    workspace = Workspace(spark, source, target)
    world, action = workspace.world, F.col("action")
    batches = {job: recipe.batch(as_of, policy) for job, recipe in ALL_JOBS.items()}
    is_message = action.isin(*EMAIL_ACTIONS) | F.col("recipient").isNotNull()
    is_current_message = is_message & F.col("run_id").isin(
        [batch.run_id for batch in batches.values()]
    )

    if step := workspace.once(f"outbox/{as_of}", policy=asdict(policy)):
        for job, recipe in ALL_JOBS.items():
            if not workspace.finished(recipe.step_name(batches[job])):
                verdicts = recipe.decide(world, batches[job], policy).verdicts
                if recipe.task:
                    verdicts = recipe.open_tasks(
                        step, world, materialize(verdicts), policy
                    )
                step.append(
                    OUTBOX_TABLE, recipe.plan(verdicts, world, policy).where(is_message)
                )
        step.mark(**{OUTBOX_PLANNED_AHEAD: True})
        step.publish()

    return (
        workspace.world[OUTBOX_TABLE]
        .where(is_current_message)
        .select(
            first_true_condition(
                {
                    job: F.col("recipe") == recipe.name
                    for job, recipe in ALL_JOBS.items()
                }
            ).alias("job"),
            F.array_join(
                F.regexp_extract_all("subject", F.lit(r":(-?\d+)")), ":"
            ).alias("subject"),
            "route",
            "action",
            "recipient",
            F.when(action.isin(*EMAIL_ACTIONS), F.col("argument")).alias("template"),
            "due",
        )
    )
