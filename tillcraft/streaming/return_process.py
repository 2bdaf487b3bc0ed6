"""Streaming returns pipeline in which each stage reads the state written by earlier decisions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.functions.dates import utc_date
from tillcraft.functions.numbers import holds
from tillcraft.operators.joins import lookup
from tillcraft.operators.ranking import top_per_group
from tillcraft.operators.stacking import union_by_name
from tillcraft.operators.workdays import WorkingDays
from tillcraft.plans.decisions.care import CARE_DECISION, earliest_valid_replies
from tillcraft.plans.decisions.focus import prune_to_keys
from tillcraft.plans.decisions.inbound import MONITOR_INBOUND
from tillcraft.plans.decisions.recipe import Recipe
from tillcraft.plans.decisions.return_effects import RETURN_LINE_KEY, RETURN_LINES_TABLE
from tillcraft.plans.decisions.returns import DECIDE_RETURN
from tillcraft.plans.decisions.settlement import (
    DOCUMENT_ID_COLUMNS,
    SETTLE,
    SETTLING_STATES,
)
from tillcraft.plans.ledger.actions import OBLIGATION_ACTIONS
from tillcraft.plans.ledger.entries import (
    OBLIGATION_CHANGES_TABLE,
    active_line_obligations,
    local_verdicts,
)
from tillcraft.plans.ledger.tasks import CARE_CASE, SUBJECT_KEY
from tillcraft.plans.model.terms import Policy
from tillcraft.sources.scratch import materialize, materialize_with_count
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target, World
from tillcraft.streaming.agenda import CATCH_UP, Agenda, turn, without_due_days
from tillcraft.streaming.events import append_new_events
from tillcraft.streaming.runner import TriggerConfig, run_stream

RECIPE_NAMES = [
    recipe.name for recipe in (DECIDE_RETURN, CARE_DECISION, MONITOR_INBOUND, SETTLE)
]


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its recipe, trigger ``event``, eligible line ``states`` and a function adding ``due_days``."""

    recipe: Recipe
    event: str
    states: tuple[str, ...]
    with_due_days: Callable[[DataFrame, World, Policy], DataFrame]


def return_process_end_to_end(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    policy: Policy = Policy(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Decide, monitor and settle returns as events arrive, with a catch-up run at the start of each day in the feed.

    Each stage reads the current source plus the state transitions, obligations and verdicts of all earlier stages.
    Catch-up runs process lines whose events were lost, and generate the reminders, expiries and overdue reviews that
    have no trigger event. A line takes each route once, which prevents duplicate requests and notifications. A
    customer care case stays open until the first valid reply in ``task_reply`` after it was opened.

    For a time-ordered feed, states, verdicts and the outbox are independent of batch boundaries. Each batch writes
    only its changes and is published atomically. Returns each line's initial and current state, return method
    (``way``), verdict count and active obligations.
    """
    workspace = Workspace(spark, source, target)

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        event_types = [
            stage.event for stage in (DECISION_STAGE, INBOUND_STAGE, SETTLEMENT_STAGE)
        ]
        new_events = append_new_events(
            step, batch_df, "return_process_events", event_types
        )
        agenda = Agenda.begin(step, new_events, "returns_caught_up_on")
        _run_stage(step, agenda, DECISION_STAGE, policy)
        _apply_care_replies(step, agenda, policy)
        _run_stage(step, agenda, INBOUND_STAGE, policy)
        # Recording a document changes a line's outstanding obligations, so later runs must be re-evaluated.
        while _run_stage(step, agenda, SETTLEMENT_STAGE, policy):
            pass

    run_stream(workspace, "return_process", "event_feed", process_batch, pace)
    return _summarize_progress(workspace.origin, workspace.world)


def _run_stage(step: Step, agenda: Agenda, stage: Stage, policy: Policy) -> bool:
    """Apply each line's runs up to and including the first mutating one. Return whether any obligation changed."""
    world = agenda.world_for(step.world, stage.event, stage.recipe)
    recipe = stage.recipe
    is_current_recipe = F.col("recipe") == recipe.name
    # A catch-up runs the stages in order, so a line it advances is evaluated by the next stage in the same turn.
    processed_turn = turn() - (
        ~is_current_recipe & (F.col("trigger") == CATCH_UP)
    ).cast("int")
    lines = world.in_states(RETURN_LINES_TABLE, stage.states).select(
        RETURN_LINE_KEY, F.col("rr_requested_date").alias("created")
    )
    history = (
        local_verdicts(world, RECIPE_NAMES, RETURN_LINE_KEY)
        .join(lines, RETURN_LINE_KEY, "left_semi")
        .groupBy(RETURN_LINE_KEY)
    )
    history = history.agg(
        F.max(processed_turn).alias("after"),
        F.collect_set(F.when(is_current_recipe, F.col("route"))).alias("taken"),
    )
    lines = lines.join(history, RETURN_LINE_KEY, "left").where(
        ~holds(F.array_contains("taken", "to_customer_care"))
    )
    lines = materialize(
        stage.with_due_days(lines, world, policy)
        if agenda.catches_up
        else without_due_days(lines)
    )
    if not (
        scheduled_runs := agenda.docket(
            stage.event, lines.withColumnRenamed(RETURN_LINE_KEY, "event_key")
        )
    ):
        return False

    mutating_rules = [
        rule
        for rule in recipe.actions
        if rule.action in ("set_state", "decide_way", *OBLIGATION_ACTIONS)
    ]
    is_mutating = F.col("route").isin(
        [route for rule in mutating_rules for route in rule.routes]
    )

    def filter_new_verdicts(verdicts: DataFrame) -> DataFrame:
        first_per_route = top_per_group(
            verdicts, [RETURN_LINE_KEY, "route"], [turn()], 1
        ).join(lines.select(RETURN_LINE_KEY, "taken"), RETURN_LINE_KEY)
        candidates = first_per_route.where(
            is_mutating | ~holds(F.array_contains("taken", F.col("route")))
        )
        first_mutating_turn = F.min(F.when(is_mutating, turn())).over(
            Window.partitionBy(RETURN_LINE_KEY)
        )
        return (
            candidates.withColumn("outdated", holds(turn() > first_mutating_turn))
            .where("NOT outdated")
            .select(verdicts.columns)
        )

    row_count_before = step.rows(OBLIGATION_CHANGES_TABLE)
    recipe.apply(step, scheduled_runs, policy, filter_new_verdicts)
    return step.rows(OBLIGATION_CHANGES_TABLE) > row_count_before


def _apply_care_replies(step: Step, agenda: Agenda, policy: Policy) -> None:
    world = step.world
    open_cases, case_count = materialize_with_count(
        CARE_CASE.waiting(world).select(
            F.col(SUBJECT_KEY).alias(RETURN_LINE_KEY), "requested_at"
        )
    )
    if not case_count:
        return
    replies = CARE_CASE.replies(
        world, open_cases.select(RETURN_LINE_KEY)
    ).withColumnRenamed(SUBJECT_KEY, RETURN_LINE_KEY)
    replies = lookup(replies, open_cases, RETURN_LINE_KEY, "inner")
    eligible_replies = replies.where(
        (F.col("replied_at") > F.col("requested_at")) & agenda.has_come("replied_at")
    )
    lines = prune_to_keys(
        world,
        eligible_replies.select(RETURN_LINE_KEY).distinct(),
        RETURN_LINES_TABLE,
        RETURN_LINE_KEY,
    ).in_states(RETURN_LINES_TABLE, DECISION_STAGE.states)
    eligible_replies = lookup(
        eligible_replies,
        lines.select(RETURN_LINE_KEY, "rl_customer_sk"),
        RETURN_LINE_KEY,
        "inner",
    )
    CARE_DECISION.answer_if_any(step, earliest_valid_replies(eligible_replies), policy)


def _with_reminder_and_expiry(
    lines: DataFrame, world: World, policy: Policy
) -> DataFrame:
    start_date = utc_date(F.min("written_at"))
    due_dates = F.array(
        *[
            F.date_add(start_date, limit_days + 1)
            for limit_days in (policy.reminder_days, policy.expiry_days)
        ]
    )
    return lines.join(
        active_line_obligations(world, ["inbound"])
        .groupBy(RETURN_LINE_KEY)
        .agg(due_dates.alias("due_days")),
        RETURN_LINE_KEY,
        "left",
    )


def _with_first_late_day(lines: DataFrame, world: World, _: Policy) -> DataFrame:
    earliest_due_dates = (
        active_line_obligations(world, list(DOCUMENT_ID_COLUMNS))
        .groupBy(RETURN_LINE_KEY)
        .agg(F.min("due").alias("due"))
    )
    overdue_dates = WorkingDays(world).shift(
        earliest_due_dates, F.col("due"), 1, "late_from"
    )
    return lines.join(
        overdue_dates.select(RETURN_LINE_KEY, F.array("late_from").alias("due_days")),
        RETURN_LINE_KEY,
        "left",
    )


def _summarize_progress(initial_world: World, current_world: World) -> DataFrame:
    activity_dfs = [
        local_verdicts(current_world, RECIPE_NAMES, RETURN_LINE_KEY).select(
            RETURN_LINE_KEY, "route"
        ),
        active_line_obligations(current_world, ["inbound", *DOCUMENT_ID_COLUMNS])
        .distinct()
        .select(RETURN_LINE_KEY, "kind", "due"),
    ]
    activity = union_by_name(activity_dfs).groupBy(RETURN_LINE_KEY)
    activity = activity.agg(
        F.count("route").alias("verdicts"),
        F.count("kind").alias("live_obligations"),
        F.min("due").alias("next_due"),
    )
    lines = current_world[RETURN_LINES_TABLE].select(
        RETURN_LINE_KEY, F.col("rl_state").alias("state"), F.col("rl_way").alias("way")
    )
    return (
        initial_world[RETURN_LINES_TABLE]
        .select(RETURN_LINE_KEY, F.col("rl_state").alias("first_state"))
        .join(lines, RETURN_LINE_KEY)
        .join(activity, RETURN_LINE_KEY, "left")
        .fillna(0, ["verdicts", "live_obligations"])
    )


DECISION_STAGE = Stage(DECIDE_RETURN, "line_received", ("received",), without_due_days)
INBOUND_STAGE = Stage(
    MONITOR_INBOUND, "receipt_posted", ("awaiting_goods",), _with_reminder_and_expiry
)
SETTLEMENT_STAGE = Stage(
    SETTLE, "settlement_posted", SETTLING_STATES, _with_first_late_day
)
