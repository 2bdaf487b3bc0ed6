"""Close pending confirmations for large orders, and run the morning job that does so before releasing orders."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.functions.hashing import stable_id
from tillcraft.functions.numbers import holds
from tillcraft.operators.joins import lookup
from tillcraft.operators.ranking import top_per_group
from tillcraft.operators.stacking import union_by_name
from tillcraft.plans.decisions.conflicts import record_conflicts
from tillcraft.plans.decisions.dockets import BatchRun
from tillcraft.plans.decisions.focus import prune_to_keys
from tillcraft.plans.decisions.recipe import DecisionResult, Recipe
from tillcraft.plans.decisions.release import (
    ORDER,
    RELEASE_ORDER,
    transition_orders,
    pending_orders,
    suspect_lines,
)
from tillcraft.plans.ledger.actions import Action
from tillcraft.plans.ledger.tasks import CONFIRMATION, SUBJECT_KEY, TASKS_TABLE
from tillcraft.plans.model.terms import Policy
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.scratch import materialize_with_count
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target, World

MORNING_RUN_TIME = time(5, tzinfo=UTC)
_LAST_MORNING_RUN_KEY = "last_morning_release"


def morning_release(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    at: datetime = datetime.combine(BUSINESS_DATE, MORNING_RUN_TIME),
    policy: Policy = Policy(),
) -> DataFrame:
    """Process replies and timeouts before ``at``, then evaluate the open orders placed before its UTC date.

    Run this every morning against the same target. An approved order is released even if it has since been put on hold.
    A declined or timed-out order is held for Sales and re-evaluated like any other. A large order that passes all
    checks opens a confirmation unless one is already open, so the manager gets a single task. If the order system
    changed an order after a local state transition, its change takes precedence and is logged in ``order_conflicts``.

    Everything is published in one step, so retries are idempotent. A run earlier than the latest one is rejected.
    Returns all confirmations to date with their outcome, deciding reply and current order state.
    """
    workspace = Workspace(spark, source, target)
    _run_morning_releases(workspace, [at.astimezone(UTC)], policy)
    return _load_confirmations(workspace.world)


def morning_release_runs(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    first_day: date = BUSINESS_DATE - timedelta(days=6),
    last_day: date = BUSINESS_DATE + timedelta(days=3),
    policy: Policy = Policy(),
) -> DataFrame:
    """Run or backfill ``morning_release`` at 05:00 UTC for each day in a date range, and return the confirmations."""
    workspace = Workspace(spark, source, target)
    days = map(date.fromordinal, range(first_day.toordinal(), last_day.toordinal() + 1))
    _run_morning_releases(
        workspace, [datetime.combine(day, MORNING_RUN_TIME) for day in days], policy
    )
    return _load_confirmations(workspace.world)


def close_confirmations(
    step: Step,
    now: datetime,
    policy: Policy,
    events_table: str | None = None,
    provisional: bool = True,
) -> None:
    """Close open confirmations that were answered or expired before ``now``, and release or hold their orders.

    The earliest approval or decline from the request time through the deadline sets the outcome, with ties broken by
    the lowest reply ID. Streaming callers pass ``events_table``. In that case answers at exactly ``now`` are included,
    and an answer event counts as an approval unless a reply has the same timestamp. If ``provisional`` is false,
    confirmations based only on the event feed stay open.
    """
    world, observation = step.world, Observation()
    if TASKS_TABLE not in world:
        return
    open_tasks = CONFIRMATION.waiting(world)
    open_tasks = open_tasks if provisional else open_tasks.where("NOT provisional")
    open_tasks = open_tasks.select(SUBJECT_KEY, "requested_at", "due_at", "run_id")
    open_tasks, count = materialize_with_count(
        open_tasks.observe(
            observation, F.min(F.unix_micros("requested_at")).alias("since")
        )
    )
    CONFIRMATION.timers.advance(step, world, int(now.timestamp()))
    if not count:
        return

    replied_at = F.col("replied_at")
    due_at = F.col("due_at")
    cutoff = F.lit(now + timedelta(seconds=1) if events_table else now)
    min_requested_at = F.timestamp_micros(F.lit(observation.get["since"]))
    replies = _answers(world, open_tasks, events_table).where(
        (replied_at >= min_requested_at) & (replied_at < cutoff)
    )
    on_time_replies = lookup(replies, open_tasks, SUBJECT_KEY, "inner").where(
        (replied_at >= F.col("requested_at")) & ~holds(replied_at > due_at)
    )
    earliest_replies = top_per_group(
        on_time_replies,
        [SUBJECT_KEY, "requested_at"],
        [replied_at, F.asc_nulls_last("reply_id")],
        1,
    )
    closed_tasks = (
        open_tasks.join(
            earliest_replies.drop("due_at", "run_id", "position"),
            [SUBJECT_KEY, "requested_at"],
            "left",
        )
        .where(replied_at.isNotNull() | (due_at < F.lit(now)))
        .withColumns(
            {
                "outcome": F.coalesce("choice", F.lit("lapsed")),
                "closed_at": F.coalesce(replied_at, due_at),
            }
        )
    )
    # Don't update orders that were cancelled or released in the meantime.
    pending_keys = pending_orders(
        prune_to_keys(world, open_tasks.select(SUBJECT_KEY), "sales_order", ORDER)
    ).select(ORDER)
    closed_tasks, count = materialize_with_count(
        closed_tasks.join(pending_keys, F.col(SUBJECT_KEY) == F.col(ORDER), "left")
    )
    if count:
        CONFIRMATION.close(step, world, closed_tasks)
        outcomes = closed_tasks.dropna(subset=ORDER).withColumnsRenamed(
            {"outcome": "route", "closed_at": "as_of"}
        )
        RELEASE_APPROVAL.answer(
            step,
            outcomes.select(ORDER, "route", "as_of", "reply_id", "replied_by"),
            policy,
        )


class _MorningRun(BatchRun):
    """A batch run limited to orders placed before the run date, as placement events handle same-day orders."""

    def narrow(self, candidates: DataFrame, key: str) -> DataFrame:
        has_placed_date = "so_placed_date" in candidates.columns
        return (
            candidates.where(F.col("so_placed_date") < self.span()[0])
            if has_placed_date
            else candidates
        )


def _run_morning_releases(
    workspace: Workspace, run_times: Sequence[datetime], policy: Policy
) -> None:
    steps = {
        run_time: workspace.once(
            f"morning_release/{run_time.isoformat()}", policy=asdict(policy)
        )
        for run_time in run_times
    }
    if not (pending_times := [run_time for run_time, step in steps.items() if step]):
        return
    world = workspace.world
    if (
        last_run_time := world.marks.get(_LAST_MORNING_RUN_KEY)
    ) and datetime.fromisoformat(last_run_time) > pending_times[0]:
        raise Refused(
            f"the morning release has already run at {last_run_time}, which is after {pending_times[0]}"
        )

    # All runs read the same source snapshot, so conflict detection and line checks only need to run once.
    record_conflicts(steps[pending_times[0]], "sales_order", pending_times[0])
    lines = suspect_lines(
        world,
        pending_orders(world),
        F.lit(pending_times[0].date()),
        F.lit(pending_times[-1].date()),
        policy,
    )
    recipe = replace(
        RELEASE_ORDER,
        prepare=lambda current, *_: current.with_tables(suspect_lines=lines),
    )
    for run_time in pending_times:
        close_confirmations(steps[run_time], run_time, policy)
        recipe.apply(
            steps[run_time],
            _MorningRun(run_time, stable_id("morning_release", run_time.timestamp())),
            policy,
        )
        steps[run_time].mark(**{_LAST_MORNING_RUN_KEY: run_time})
        steps[run_time].publish()


def _answers(
    world: World, open_tasks: DataFrame, events_table: str | None
) -> DataFrame:
    replies = CONFIRMATION.replies(world, open_tasks.select(SUBJECT_KEY)).where(
        "choice IN ('approved', 'declined')"
    )
    replies = replies.select(
        SUBJECT_KEY, "replied_at", "choice", "reply_id", "replied_by"
    )
    if not events_table:
        return replies
    events = prune_to_keys(
        world, open_tasks.select(SUBJECT_KEY), events_table, "event_key"
    )[events_table]
    approvals = events.where("kind = 'approval_answered'").select(
        "event_key", "event_time", F.lit("approved")
    )
    return union_by_name([replies, approvals.toDF(SUBJECT_KEY, "replied_at", "choice")])


def _load_confirmations(world: World) -> DataFrame:
    order_states = world["sales_order"].select(
        ORDER, F.col("so_state").alias("order_state")
    )
    tasks = CONFIRMATION.of(world).select(
        F.col(SUBJECT_KEY).alias(ORDER), "requested_at", "due_at", "outcome", "reply_id"
    )
    return tasks.join(order_states, ORDER, "left")


def _apply_effects(step: Step, decided: DecisionResult) -> None:
    is_approved = F.col("route") == "approved"
    routes = F.array(F.when(is_approved, "release").otherwise("hold_sales")).alias(
        "routes"
    )
    approver = F.when(is_approved, F.col("replied_by")).alias("approved_by")
    world = prune_to_keys(
        decided.world, decided.verdicts.select(ORDER), "sales_order", ORDER
    )
    transition_orders(
        step, world, decided.verdicts.select(ORDER, "run_id", "as_of", routes, approver)
    )


RELEASE_APPROVAL = Recipe(
    name="release_approval",
    subject={"order_number": ORDER},
    reasons={
        "approved": "the sales manager approved the release",
        "declined": "the sales manager declined the release",
        "lapsed": "nobody answered within {approval_working_days} working days",
    },
    actions=(
        Action(("approved",), "release"),
        Action(("declined", "lapsed"), "hold", "Sales"),
        Action(("declined", "lapsed"), "notify", "sales"),
    ),
    effects=_apply_effects,
)
