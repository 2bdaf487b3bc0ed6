"""The register of tasks that need a manual decision, shared by batch and streaming jobs.

Rules produce the same verdict on every run until someone replies. Only the first verdict opens a task: a subject has at
most one open task per type, which keeps its deadline until it is answered or expires. Task updates are appended as new
row versions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.dates import (
    local_date,
    local_to_timestamp,
    local_second_of_day,
)
from tillcraft.functions.numbers import holds
from tillcraft.operators.joins import lookup
from tillcraft.operators.ranking import latest_per_group, top_per_group
from tillcraft.operators.stacking import empty_dataframe, union_by_name
from tillcraft.operators.workdays import WorkingDays
from tillcraft.plans.decisions.focus import prune_to_keys
from tillcraft.plans.ledger.actions import APPROVAL_DEADLINE, CARE_DEADLINE, Deadline
from tillcraft.plans.ledger.entries import (
    REPLIES_TABLE,
    has_replies_table,
    task_replies,
)
from tillcraft.plans.model.terms import Policy
from tillcraft.settings import BUSINESS_ZONE
from tillcraft.sources.scratch import materialize_with_count
from tillcraft.sources.timers import TimerStore
from tillcraft.sources.workspace import Step
from tillcraft.sources.world import Source, World

TASKS_TABLE = "task_register"
SUBJECT_KEY = "subject_key"
# Task outcomes: OPEN is awaiting a decision; VOID means a late event showed the task should never have been opened.
OPEN, VOID = "open", "void"

# A task is provisional while it is based only on the event feed, so a late event may still correct it.
_TASK_SCHEMA = f"""task string, {SUBJECT_KEY} bigint, requested_at timestamp, due_at timestamp, run_id bigint, outcome string,
    closed_at timestamp, reply_id bigint, replied_by string, provisional boolean"""


@dataclass(frozen=True)
class Task:
    """A task type, identified by ``name`` in ``task_reply``, triggered by verdicts on ``route`` and due in ``term``.

    Replies identify the subject in their ``reply_key`` column. Tasks that expire at their deadline use ``timers``;
    the rest stay in a queue until closed. Either way, open tasks can be found without scanning closed ones.
    """

    name: str
    reply_key: str
    route: str
    term: Deadline
    timers: TimerStore | None = None

    @property
    def queue(self) -> str:
        """The name of the table of subjects with an open task, used by task types without timers."""
        return f"{self.name}_queue"

    def of(self, world: World, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest version of each non-void task of this type, optionally for single-column ``keys`` only."""
        if TASKS_TABLE not in world:
            return empty_dataframe(world.spark, _TASK_SCHEMA)
        keys = keys and keys.toDF(SUBJECT_KEY).distinct()
        versions = prune_to_keys(world, keys, TASKS_TABLE, SUBJECT_KEY)[
            TASKS_TABLE
        ].where(F.col("task") == self.name)
        if keys:
            versions = lookup(versions, keys, SUBJECT_KEY, "left_semi").select(
                versions.columns
            )
        current = latest_per_group(
            versions, [SUBJECT_KEY, "requested_at"], ["change_no"]
        )
        return current.where(F.col("outcome") != VOID).drop("change_no")

    def waiting(self, world: World) -> DataFrame:
        """Return the open tasks of this type."""
        if self.timers:
            keys = self.timers.waiting(world)
        else:
            keys = (
                world[self.queue]
                if self.queue in world
                else empty_dataframe(world.spark, f"{SUBJECT_KEY} bigint")
            )
        return self.of(world, keys).where(F.col("outcome") == OPEN)

    def replies(self, world: World, keys: DataFrame) -> DataFrame:
        """Return this task type's replies by subject, pruned to single-column ``keys``. Other keys may remain."""
        pruned = (
            prune_to_keys(world, keys, REPLIES_TABLE, self.reply_key)
            if has_replies_table(world)
            else world
        )
        return task_replies(pruned, self.name).withColumnRenamed(
            self.reply_key, SUBJECT_KEY
        )

    def open(
        self, step: Step, world: World, requests: DataFrame, policy: Policy
    ) -> DataFrame:
        """Open a task for each subject's first request after all its tasks have closed, and return those requests.

        Each request is a subject key, timestamp and run ID. If all requests are duplicates, nothing is written.
        """
        requests = requests.toDF(SUBJECT_KEY, "requested_at", "run_id")
        requested_at = F.col("requested_at")
        if TASKS_TABLE in world:
            existing = self.of(world, requests.select(SUBJECT_KEY)).groupBy(SUBJECT_KEY)
            existing = existing.agg(
                F.bool_or(F.col("outcome") == OPEN).alias("busy"),
                F.max("closed_at").alias("until"),
            )
            can_open = ~holds(F.col("busy") | (requested_at <= F.col("until")))
            requests, count = materialize_with_count(
                lookup(requests, existing, SUBJECT_KEY).where(can_open)[
                    requests.columns
                ]
            )
            if not count:
                return requests
        first_requests = top_per_group(
            requests, [SUBJECT_KEY], [requested_at, "run_id"], 1
        ).select(requests.columns)
        self.record(
            step,
            world,
            self.with_deadline(first_requests, requested_at, world, policy).withColumn(
                "outcome", F.lit(OPEN)
            ),
        )
        return first_requests

    def record(
        self, step: Step, world: World, tasks: DataFrame, provisional: bool = False
    ) -> None:
        """Append new tasks or task versions, then set timers for the open tasks or enqueue them."""
        self.amend(step, tasks, provisional)
        open_tasks = tasks.where(F.col("outcome") == OPEN)
        if self.timers:
            self.timers.set(step, world, open_tasks.select(SUBJECT_KEY, "due_at"))
        else:
            step.append(self.queue, open_tasks.select(SUBJECT_KEY))

    def close(self, step: Step, world: World, tasks: DataFrame) -> None:
        """Append the final versions of tasks that are open in ``world`` and remove them from the queue."""
        self.amend(step, tasks)
        if self.queue in world:
            step.replace(
                self.queue,
                world[self.queue].join(
                    step.added(TASKS_TABLE), SUBJECT_KEY, "left_anti"
                ),
            )

    def amend(self, step: Step, tasks: DataFrame, provisional: bool = False) -> None:
        """Append new task versions, filling missing columns with nulls."""
        empty_df = empty_dataframe(tasks.sparkSession, _TASK_SCHEMA)
        versions = tasks.withColumns(
            {"task": F.lit(self.name), "provisional": F.lit(provisional)}
        )
        step.supersede(
            TASKS_TABLE,
            union_by_name([empty_df, versions]).select(empty_df.columns),
            "change_no",
        )

    def with_deadline(
        self, requests: DataFrame, requested_at: Column, world: World, policy: Policy
    ) -> DataFrame:
        """Add ``due_at``: the request time plus the policy's working-day limit, at the same local time of day."""
        days = getattr(policy, self.term.field)
        with_due_day = WorkingDays(world).shift(
            requests, local_date(requested_at, BUSINESS_ZONE), days, "due_day"
        )
        due_at = local_to_timestamp(
            "due_day", local_second_of_day(requested_at, BUSINESS_ZONE), BUSINESS_ZONE
        )
        return with_due_day.withColumn("due_at", due_at).drop("due_day")


CONFIRMATION = Task(
    "release",
    "order_number",
    "release_confirmed",
    APPROVAL_DEADLINE,
    TimerStore("confirmation_timers"),
)
CARE_CASE = Task("care", "line_id", "to_customer_care", CARE_DEADLINE)


def list_tasks(
    spark: SparkSession, source: Source, *, outcome: str | None = None
) -> DataFrame:
    """Return the confirmations and care cases in a target's task register, optionally filtered by ``outcome``."""
    world = World.open(spark, source)
    tasks = union_by_name(task.of(world) for task in (CONFIRMATION, CARE_CASE))
    return tasks if outcome is None else tasks.where(F.col("outcome") == outcome)
