"""Apply the resolutions chosen by customer care to return lines routed for manual review."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.dates import local_date
from tillcraft.functions.numbers import holds
from tillcraft.operators.joins import lookup
from tillcraft.operators.ranking import top_per_group
from tillcraft.operators.stacking import first_true_condition
from tillcraft.operators.workdays import WorkingDays
from tillcraft.plans.decisions.recipe import DecisionResult, Recipe
from tillcraft.plans.decisions.return_effects import (
    RETURN_LINE_KEY,
    LINE_SUBJECT,
    advance_lines,
)
from tillcraft.plans.decisions.returns import DECIDE_RETURN, RESOLUTION_ACTIONS
from tillcraft.plans.ledger.entries import task_replies, verdict_table
from tillcraft.plans.ledger.tasks import CARE_CASE, OPEN, SUBJECT_KEY, TASKS_TABLE
from tillcraft.plans.model.terms import RESOLUTIONS, Policy
from tillcraft.settings import BUSINESS_DATE, BUSINESS_ZONE
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target

CARE_CASES_TABLE = "care_cases"
UNUSED_REPLIES_TABLE = "unused_care_replies"


def apply_care_decisions(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
    run_id: int | None = None,
) -> DataFrame:
    """Resolve each line routed to customer care using its earliest valid reply, and return all such cases.

    A reply must be dated between the local request date and ``as_of``, inclusive, and deadlines start from the reply
    date. Publishes the lines' state transitions and who decided them, obligations, return instructions, and
    ``unused_care_replies`` with the reason each reply was ignored. A case is ``overdue`` if it was answered after its
    ``task_due``, or is still unanswered past that date.
    """
    workspace = Workspace(spark, source, target)
    batch = CARE_DECISION.batch(as_of, policy, run_id=run_id)
    if step := workspace.once(
        CARE_DECISION.step_name(batch), as_of=as_of, policy=asdict(policy)
    ):
        routed = DECIDE_RETURN.decide(workspace.world, batch, policy).verdicts.where(
            "route = 'to_customer_care'"
        )
        cases = materialize(
            routed.select(RETURN_LINE_KEY, "rl_customer_sk", "rr_requested_date")
        )
        outcomes = _resolve(step, cases, as_of, policy)
        step.append(
            CARE_CASES_TABLE,
            outcomes.withColumn("run_id", F.lit(batch.run_id).cast("bigint")),
        )
        step.publish()
    return (
        workspace.world[CARE_CASES_TABLE]
        .where(F.col("run_id") == batch.run_id)
        .drop("run_id")
    )


def earliest_valid_replies(replies: DataFrame) -> DataFrame:
    """Return each line's earliest reply with a valid resolution, in the answer schema of :data:`CARE_DECISION`."""
    earliest = top_per_group(
        replies.where(F.col("choice").isin(*RESOLUTIONS)),
        [RETURN_LINE_KEY],
        ["replied_at", "reply_id"],
        1,
    )
    resolution = F.col("choice")
    answer_cols = {
        "route": resolution,
        "rl_way": resolution,
        "as_of": F.col("replied_at"),
    }
    return earliest.withColumns(answer_cols).select(
        RETURN_LINE_KEY, *answer_cols, "reply_id", "replied_by", "rl_customer_sk"
    )


def _resolve(step: Step, cases: DataFrame, as_of: date, policy: Policy) -> DataFrame:
    world = step.world
    replies = lookup(
        task_replies(world, "care").withColumnRenamed("line_id", RETURN_LINE_KEY),
        cases,
        RETURN_LINE_KEY,
    )
    replies = materialize(replies.withColumn("reason", _reply_rejection_reason(as_of)))
    decided = CARE_DECISION.answer(
        step, earliest_valid_replies(replies.where("reason IS NULL")), policy
    )

    unused = replies.join(
        step.world[verdict_table(CARE_DECISION.name)], "reply_id", "left_anti"
    )
    unused = unused.select(
        "reply_id", RETURN_LINE_KEY, "replied_at", "choice", "replied_by", "reason"
    )
    step.replace(UNUSED_REPLIES_TABLE, unused.fillna("already_decided", "reason"))

    def max_for_action(action: str, column: str) -> Column:
        return F.max(F.when(F.col("action") == action, F.col(column)))

    action_summary = decided.actions.groupBy("subject").agg(
        max_for_action("set_state", "argument").alias("state"),
        max_for_action("expect", "argument").alias("obligation"),
        max_for_action("expect", "due").alias("obligation_due"),
    )
    outcomes = cases.join(
        decided.verdicts.join(action_summary, "subject"), RETURN_LINE_KEY, "left"
    )
    return (
        WorkingDays(world)
        .shift(
            outcomes, F.col("rr_requested_date"), policy.care_working_days, "task_due"
        )
        .select(
            RETURN_LINE_KEY,
            F.coalesce("state", F.lit("received")).alias("state"),
            "reply_id",
            F.col("route").alias("way"),
            "obligation",
            "obligation_due",
            "task_due",
            holds(F.coalesce("day", F.lit(as_of)) > F.col("task_due")).alias("overdue"),
        )
    )


def _reply_rejection_reason(as_of: date) -> Column:
    reply_date = local_date("replied_at", BUSINESS_ZONE)
    return first_true_condition(
        {
            "no_open_case": F.col("rr_requested_date").isNull(),
            "no_such_way": ~holds(F.col("choice").isin(*RESOLUTIONS)),
            "undated": reply_date.isNull(),
            "before_request": reply_date < F.col("rr_requested_date"),
            "after_as_of": reply_date > F.lit(as_of),
        }
    )


def _apply_effects(step: Step, decided: DecisionResult) -> None:
    advance_lines(step, decided, renew=True)
    if TASKS_TABLE in decided.world:
        closure_cols = "outcome", "closed_at", "reply_id", "replied_by"
        choices = decided.verdicts.select(
            RETURN_LINE_KEY, "route", "as_of", "reply_id", "replied_by"
        ).toDF(SUBJECT_KEY, *closure_cols)
        open_cases = CARE_CASE.of(decided.world, choices.select(SUBJECT_KEY)).where(
            F.col("outcome") == OPEN
        )
        CARE_CASE.close(
            step,
            decided.world,
            open_cases.drop(*closure_cols).join(choices, SUBJECT_KEY),
        )


CARE_DECISION = Recipe(
    name="care_decision",
    subject=LINE_SUBJECT,
    customer="rl_customer_sk",
    reasons=dict.fromkeys(
        RESOLUTIONS, "customer care chose this way in reply {reply_id}"
    ),
    actions=RESOLUTION_ACTIONS,
    effects=_apply_effects,
)
