"""Monitoring alerts for missed job runs and overdue obligations."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators.workdays import WorkingDays
from tillcraft.plans.decisions.dockets import BatchRun, CaseBatch
from tillcraft.plans.decisions.recipe import Recipe
from tillcraft.plans.ledger.actions import Action
from tillcraft.plans.ledger.entries import (
    ACTIVE_OBLIGATION_STATES,
    ledger_entries,
    obligations,
)
from tillcraft.plans.model.terms import Policy
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

MISSED_PERIODS = 2
GRACE_WORKING_DAYS = 1
NOTIFY_OPERATIONS_ACTIONS = (Action(("late",), "notify", "operations"),)


def silent_deployments(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: datetime = datetime.combine(BUSINESS_DATE, time(12), UTC),
    run_id: int | None = None,
) -> DataFrame:
    """Alert on scheduled jobs that never ran or last ran more than two periods ago. Failed runs count as runs."""
    alerts = SILENT_DEPLOYMENT.run(
        Workspace(spark, source, target), as_of, Policy(), run_id=run_id
    )
    return alerts.select("sk", "deployment", "period_minutes", "last_run")


def overdue_obligations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    run_id: int | None = None,
) -> DataFrame:
    """Alert on active obligations that are more than one working day past due."""
    alerts = OVERDUE_OBLIGATION.run(
        Workspace(spark, source, target), as_of, Policy(), run_id=run_id
    )
    return alerts.select(
        "entry_id", F.col("about").alias("subject"), "kind", "due", "days_late"
    )


def judge_deployments(world: World, batch: BatchRun, _: Policy) -> DataFrame:
    """Return scheduled deployments that are overdue as of the batch timestamp."""
    scheduled = world["master_data"].where(
        "kind = 'deployment' AND period_minutes IS NOT NULL"
    )
    scheduled = batch.cases(
        scheduled.select("sk", F.col("code").alias("deployment"), "period_minutes"),
        "sk",
    )
    last_runs = (
        ledger_entries(world, "run")
        .groupBy("deployment")
        .agg(F.max("written_at").alias("last_run"))
    )
    cutoff_seconds = (
        F.unix_seconds(F.lit(batch.as_of))
        - F.col("period_minutes").cast("bigint") * 60 * MISSED_PERIODS
    )
    is_late = F.col("last_run").isNull() | (
        F.col("last_run") < F.timestamp_seconds(cutoff_seconds)
    )
    return (
        scheduled.join(last_runs, "deployment", "left")
        .where(is_late)
        .withColumn("route", F.lit("late"))
    )


def judge_obligations(world: World, docket: CaseBatch, _: Policy) -> DataFrame:
    """Return active obligations that are past their grace period, with ``days_late`` in working days."""
    active = obligations(world).where(F.col("state").isin(*ACTIVE_OBLIGATION_STATES))
    active = docket.cases(
        active.select("entry_id", F.col("subject").alias("about"), "kind", "due"),
        "entry_id",
    )
    with_days_late = active.withColumn(
        "days_late", WorkingDays(world).between(F.col("due"), F.col("day"))
    )
    return with_days_late.where(F.col("days_late") > GRACE_WORKING_DAYS).withColumn(
        "route", F.lit("late")
    )


SILENT_DEPLOYMENT = Recipe(
    name="silent_deployment",
    subject={"deployment_sk": "sk"},
    judge=judge_deployments,
    reasons={
        "late": "{deployment} should run every {period_minutes} minutes and has missed two turns"
    },
    actions=NOTIFY_OPERATIONS_ACTIONS,
)

OVERDUE_OBLIGATION = Recipe(
    name="overdue_obligation",
    subject={"entry_id": "entry_id", "about": "about", "kind": "kind"},
    judge=judge_obligations,
    reasons={
        "late": "the {kind} of {about} was due on {due}, {days_late} working days ago"
    },
    actions=NOTIFY_OPERATIONS_ACTIONS,
)
