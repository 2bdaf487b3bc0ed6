"""Match release confirmation requests to their answers, and hold the orders whose requests time out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.dates import local_date
from tillcraft.functions.numbers import holds
from tillcraft.functions.subjects import build_subject_key
from tillcraft.operators.graphs import traverse_chains
from tillcraft.operators.ordering import with_running_aggregates
from tillcraft.operators.stacking import first_true_condition, union_by_name
from tillcraft.plans.decisions.confirmations import close_confirmations
from tillcraft.plans.decisions.dockets import event_run_id
from tillcraft.plans.ledger.actions import OUTBOX_TABLE, Action, plan_actions
from tillcraft.plans.ledger.tasks import CONFIRMATION, OPEN, SUBJECT_KEY, VOID
from tillcraft.plans.model.terms import Policy
from tillcraft.settings import BUSINESS_ZONE
from tillcraft.sources.scratch import materialize
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target, World
from tillcraft.streaming.events import IngestedBatch, append_new_events
from tillcraft.streaming.runner import TriggerConfig, run_stream

APPROVAL_KINDS = ("approval_requested", "approval_answered")
HOLD_ACTIONS = (
    Action(("lapsed",), "hold", "Sales"),
    Action(("not_lapsed",), "withdraw_hold", "Sales"),
)

# Tie-break order for timeline entries with the same timestamp.
_REQUEST, _ANSWER, _DEADLINE = range(3)


def stream_approval_timeouts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    policy: Policy = Policy(),
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Update the task table as approval events arrive, and return its confirmations.

    Each confirmation is answered, on hold after a timeout, or pending. Every timeout adds one hold action for Sales to
    the outbox. Confirmations derived from the feed are recomputed on each new event for their order, so an on-time
    answer that arrives late withdraws the hold. A confirmation opened by a release run in the same target is not
    duplicated by its request event, and its answer or timeout transitions the order as in ``morning_release``.
    """
    workspace = Workspace(spark, source, target)

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        ingested = append_new_events(step, batch_df, "approval_events", APPROVAL_KINDS)
        close_confirmations(
            step, ingested.now, policy, ingested.table, provisional=False
        )
        world = step.world
        changes = materialize(_get_changed_confirmations(world, ingested, policy))
        CONFIRMATION.record(step, world, changes, provisional=True)
        CONFIRMATION.timers.advance(step, world, ingested.clock)
        step.append(
            OUTBOX_TABLE,
            plan_actions(
                _get_hold_change_verdicts(changes), HOLD_ACTIONS, world, policy
            ),
        )

    run_stream(workspace, "approvals", "event_feed", process_batch, pace)
    outcome = first_true_condition(
        {"pending": F.col("outcome") == OPEN, "hold": F.col("outcome") == "lapsed"},
        "answered",
    )
    answered_at = F.when(outcome == "answered", F.col("closed_at"))
    result = CONFIRMATION.of(workspace.world).select(
        SUBJECT_KEY, "requested_at", "due_at", answered_at, outcome
    )
    return result.toDF(
        "order_number", "requested_at", "due_at", "answered_at", "outcome"
    )


def build_confirmations(events: DataFrame, world: World, policy: Policy) -> DataFrame:
    """Return the requests that open a confirmation, with ``due_at`` and, if answered on time, ``answered_at``.

    A request opens a confirmation only if none is open. This is a state machine per order, but it needs no sequential
    pass. Nothing is open after an answer, so the earliest of the requests with the same next answer opens one. If it
    times out, the first request after its deadline opens the next, and so on along a chain.
    """
    requests = materialize(_with_next_events(events, world, policy))
    node = F.struct(SUBJECT_KEY, "requested_at")
    first_requests = requests.groupBy(SUBJECT_KEY, "next_answer").agg(
        F.min("requested_at").alias("requested_at")
    )
    timed_out = requests.dropna(subset="next_request").where(
        ~holds(F.col("next_answer") < F.col("next_request"))
    )
    successor = F.struct(SUBJECT_KEY, F.col("next_request").alias("requested_at"))
    edges = timed_out.select(node.alias("source"), successor.alias("target"))
    opening_requests = traverse_chains(
        first_requests.select(node.alias("node")), edges
    ).select("node.*")

    within_deadline = ~holds(F.col("next_answer") > F.col("due_at"))
    return requests.join(
        opening_requests, [SUBJECT_KEY, "requested_at"], "left_semi"
    ).select(
        SUBJECT_KEY,
        "requested_at",
        "due_at",
        F.when(within_deadline, F.col("next_answer")).alias("answered_at"),
    )


def _with_next_events(events: DataFrame, world: World, policy: Policy) -> DataFrame:
    """Return each request with its deadline, the first answer at or after it and the first request after the deadline."""
    events = events.withColumnRenamed("event_key", SUBJECT_KEY)
    event_time = F.col("event_time")
    entry_type = F.col("turn")
    requests = CONFIRMATION.with_deadline(
        events.where(F.col("kind") == "approval_requested"), event_time, world, policy
    )
    request_entries = F.explode(
        F.create_map(F.lit(_REQUEST), event_time, F.lit(_DEADLINE), "due_at")
    ).alias("turn", "at")
    answers = events.where(F.col("kind") == "approval_answered")
    answers = answers.select(
        SUBJECT_KEY, F.lit(_ANSWER).alias("turn"), event_time.alias("at")
    )
    timeline = union_by_name(
        [
            requests.select(
                SUBJECT_KEY, event_time.alias("requested_at"), request_entries
            ),
            answers,
        ]
    ).dropna(subset="at")

    def value_if_type(expected_type: int, column: str) -> Column:
        return F.when(entry_type == expected_type, F.col(column))

    next_event_cols = {
        "next_answer": value_if_type(_ANSWER, "at"),
        "next_request": value_if_type(_REQUEST, "at"),
    }
    enriched = with_running_aggregates(
        timeline,
        [SUBJECT_KEY],
        [F.desc("at"), F.desc("turn")],
        minimums=next_event_cols,
    )
    return (
        enriched.where(entry_type != _ANSWER)
        .groupBy(SUBJECT_KEY, "requested_at")
        .agg(
            F.max(value_if_type(_DEADLINE, "at")).alias("due_at"),
            F.max(value_if_type(_REQUEST, "next_answer")).alias("next_answer"),
            F.max(value_if_type(_DEADLINE, "next_request")).alias("next_request"),
        )
    )


def _get_changed_confirmations(
    world: World, ingested: IngestedBatch, policy: Policy
) -> DataFrame:
    """Return the feed-derived confirmations that a batch opens, closes, corrects or voids, with their prior state."""
    events = ingested.histories(CONFIRMATION.timers)
    event_time = F.col("event_time")
    task_keys = [SUBJECT_KEY, "requested_at"]
    existing = CONFIRMATION.of(world, events.select("event_key"))
    while_open = (event_time >= F.col("requested_at")) & ~holds(
        event_time > F.coalesce("closed_at", "due_at")
    )
    is_duplicate = (
        (F.col("event_key") == F.col(SUBJECT_KEY))
        & (F.col("kind") == "approval_requested")
        & while_open
    )
    current = build_confirmations(
        events.join(existing.where("NOT provisional"), is_duplicate, "left_anti"),
        world,
        policy,
    )

    timed_out_at = F.when(ingested.has_passed(F.col("due_at")), F.col("due_at"))
    outcome = first_true_condition(
        {
            "answered": F.col("answered_at").isNotNull(),
            "lapsed": timed_out_at.isNotNull(),
        },
        OPEN,
    )
    current = current.select(
        *task_keys,
        "due_at",
        outcome.alias("outcome"),
        F.coalesce("answered_at", timed_out_at).alias("closed_at")
    )
    state = F.struct("due_at", "outcome", "closed_at")
    joined = current.join(
        existing.where("provisional").select(*task_keys, state.alias("before")),
        task_keys,
        "full",
    )
    return joined.fillna(VOID, "outcome").where(~state.eqNullSafe(F.col("before")))


def _get_hold_change_verdicts(changes: DataFrame) -> DataFrame:
    """Return a verdict for each confirmation whose outcome changed to or from ``lapsed``."""
    is_timed_out = F.col("outcome") == "lapsed"
    return changes.where(
        is_timed_out != holds(F.col("before.outcome") == "lapsed")
    ).select(
        event_run_id(F.lit("approval_requested"), SUBJECT_KEY, "requested_at").alias(
            "run_id"
        ),
        F.lit("release_approval").alias("recipe"),
        F.coalesce("due_at", "before.due_at").alias("as_of"),
        local_date(F.coalesce("due_at", "before.due_at"), BUSINESS_ZONE).alias("day"),
        build_subject_key({"order_number": SUBJECT_KEY}).alias("subject"),
        F.when(is_timed_out, "lapsed").otherwise("not_lapsed").alias("route"),
    )
