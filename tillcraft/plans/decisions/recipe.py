"""Shared recipe logic: rendering verdict reasons, recording verdicts and actions, and running idempotently."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillcraft.functions.dates import local_date, utc_midnight
from tillcraft.functions.hashing import stable_id
from tillcraft.functions.subjects import build_subject_key
from tillcraft.functions.text import render_selected_template
from tillcraft.operators.joins import lookup
from tillcraft.plans.decisions.conflicts import record_conflicts
from tillcraft.plans.decisions.dockets import (
    BatchRun,
    CaseBatch,
    Keys,
    WorkList,
    event_run_id,
)
from tillcraft.plans.decisions.focus import full_run, prune_to_keys
from tillcraft.plans.ledger.actions import OUTBOX_TABLE, Action, plan_actions
from tillcraft.plans.ledger.entries import verdict_table
from tillcraft.plans.ledger.tasks import SUBJECT_KEY, Task
from tillcraft.plans.model.terms import Policy
from tillcraft.settings import BUSINESS_ZONE
from tillcraft.sources.scratch import materialize_with_count
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import World

# Marks a world whose outbox may already contain a day's messages before that day's runs execute.
OUTBOX_PLANNED_AHEAD = "outbox_planned_ahead"


@dataclass(frozen=True)
class DecisionResult:
    """A run's verdicts, the world they were computed from and, once they are recorded, their actions."""

    recipe: "Recipe"
    world: World
    docket: CaseBatch | None
    verdicts: DataFrame
    actions: DataFrame | None = None


@dataclass(frozen=True)
class Recipe:
    """The rules, actions and effects that define one type of decision.

    ``subject`` maps the fields of the ledger's subject key to columns; the first column identifies cases in a batch.
    ``judge`` returns one row per case and ``route`` with its evidence, and ``reasons`` holds a template per route that
    may reference evidence columns and policy fields. ``effects`` adds the resulting changes to the run's step.
    ``prepare`` may add tables that both ``judge`` and ``effects`` need. A recipe without a ``judge`` records manual
    decisions. ``customer`` is the verdicts' customer key column, ``moves`` is the table whose rows change state, and
    ``task`` is the manual task that one of the routes opens.
    """

    name: str
    subject: Mapping[str, str]
    reasons: Mapping[str, str]
    actions: Sequence[Action]
    judge: Callable[[World, CaseBatch, Policy], DataFrame] | None = None
    effects: Callable[[Step, DecisionResult], None] | None = None
    prepare: Callable[[World, CaseBatch, Policy], World] | None = None
    customer: str | None = None
    moves: str | None = None
    task: Task | None = None

    @property
    def key(self) -> str:
        """The key column that identifies this recipe's cases in a batch."""
        return next(iter(self.subject.values()))

    def decide(self, world: World, batch: CaseBatch, policy: Policy) -> DecisionResult:
        """Evaluate a batch of cases without recording anything."""
        if self.prepare:
            world = self.prepare(world, batch, policy)
        verdicts = batch.stamp(self.judge(world, batch, policy), self.key)
        return DecisionResult(self, world, batch, self._explained(verdicts, policy))

    def plan(self, verdicts: DataFrame, world: World, policy: Policy) -> DataFrame:
        """Return the actions triggered by the given verdicts."""
        return plan_actions(verdicts, self.actions, world, policy, self.customer)

    def open_tasks(
        self, step: Step, world: World, verdicts: DataFrame, policy: Policy
    ) -> DataFrame:
        """Open the tasks that stored verdicts require. Returns the verdicts, excluding duplicate task requests."""
        if self.task is None:
            return verdicts
        needs_task = F.col("route") == self.task.route
        opened_tasks = self.task.open(
            step,
            world,
            verdicts.where(needs_task).select(self.key, "as_of", "run_id"),
            policy,
        )
        opened_tasks = opened_tasks.select(
            F.col(SUBJECT_KEY).alias(self.key), "run_id", F.lit(True).alias("_opened")
        )
        return (
            lookup(verdicts, opened_tasks, [self.key, "run_id"])
            .where(~needs_task | F.col("_opened"))
            .drop("_opened")
        )

    def record(
        self, step: Step, world: World, batch: CaseBatch, policy: Policy
    ) -> DecisionResult:
        """Evaluate a batch, and append the verdicts to the recipe's history and their actions to the outbox."""
        return self._append(step, self.decide(world, batch, policy), policy)

    def apply(
        self,
        step: Step,
        batch: CaseBatch,
        policy: Policy,
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DecisionResult:
        """:meth:`record` a batch's verdicts, optionally filtered by ``filter_fn``, and apply their effects."""
        decision = self.decide(step.world, batch, policy)
        return self._enact(
            step,
            (
                replace(decision, verdicts=filter_fn(decision.verdicts))
                if filter_fn
                else decision
            ),
            policy,
        )

    def answer(self, step: Step, answers: DataFrame, policy: Policy) -> DecisionResult:
        """Record manual decisions and apply their effects. Each answer must have a ``route`` and an ``as_of``."""
        run_cols = {
            "day": local_date("as_of", BUSINESS_ZONE),
            "run_id": event_run_id(F.lit(self.name), self.key, "as_of"),
            "trigger": F.lit("answer"),
        }
        verdicts = self._explained(answers.withColumns(run_cols), policy)
        return self._enact(
            step, DecisionResult(self, step.world, None, verdicts), policy
        )

    def answer_if_any(self, step: Step, answers: DataFrame, policy: Policy) -> None:
        """Call :meth:`answer`, skipping all writes if ``answers`` is empty."""
        answers, count = materialize_with_count(answers)
        if count:
            self.answer(step, answers, policy)

    def step_name(self, batch: BatchRun) -> str:
        """Return the name under which a batch run is logged."""
        return f"{self.name}/{batch.run_id}"

    def run(
        self,
        workspace: Workspace,
        as_of: date | datetime,
        policy: Policy,
        keys: Keys = None,
        run_id: int | None = None,
        result: str | None = None,
    ) -> DataFrame:
        """Run a batch idempotently and return its verdicts, or the rows it added to the ``result`` table.

        A run over all candidates also records conflicts: earlier transitions that the source has since overridden.
        """
        work_list = WorkList.of(workspace.spark, keys)
        batch = self.batch(as_of, policy, work_list, run_id)
        fingerprint = work_list and work_list.fingerprint
        if step := workspace.once(
            self.step_name(batch),
            as_of=batch.as_of,
            keys=fingerprint,
            policy=asdict(policy),
        ):
            with nullcontext() if work_list else full_run(workspace.spark):
                if self.moves and not work_list:
                    record_conflicts(step, self.moves, batch.as_of)
                self.apply(step, batch, policy)
                step.publish()
        return workspace.world[result or verdict_table(self.name)].where(
            F.col("run_id") == batch.run_id
        )

    def batch(
        self,
        as_of: date | datetime,
        policy: Policy,
        work_list: WorkList | None = None,
        run_id: int | None = None,
    ) -> BatchRun:
        """Build a batch run. The default ``run_id`` is deterministic, so identical arguments count as a retry."""
        as_of_ts = as_of if isinstance(as_of, datetime) else utc_midnight(as_of)
        if run_id is None:
            run_id = stable_id(
                self.name,
                as_of_ts.timestamp(),
                policy,
                work_list and work_list.fingerprint,
            )
        return BatchRun(as_of_ts, run_id, work_list and work_list.keys)

    def _explained(self, verdicts: DataFrame, policy: Policy) -> DataFrame:
        audit_cols = {
            "recipe": F.lit(self.name),
            "subject": build_subject_key(self.subject),
            "reason": render_selected_template("route", self.reasons, **asdict(policy)),
            "policy_id": F.lit(stable_id(policy)).cast("bigint"),
            "written_at": F.lit(datetime.now(UTC)),
        }
        return verdicts.withColumns(audit_cols)

    def _append(
        self, step: Step, decision: DecisionResult, policy: Policy
    ) -> DecisionResult:
        world, observation = decision.world, Observation()
        step.append(
            verdict_table(self.name),
            decision.verdicts.observe(
                observation, F.collect_set("route").alias("routes")
            ),
        )
        verdicts = actionable_verdicts = step.added(verdict_table(self.name))
        if self.task and self.task.route in observation.get["routes"]:
            actionable_verdicts = self.open_tasks(step, world, verdicts, policy)
        pruned_world = world
        if self.customer:
            pruned_world = prune_to_keys(
                world, verdicts.select(self.customer), "customer_dim", "c_customer_sk"
            )
        actions = new_actions = self.plan(actionable_verdicts, pruned_world, policy)
        if isinstance(decision.docket, BatchRun) and world.marks.get(
            OUTBOX_PLANNED_AHEAD
        ):
            existing_actions = world[OUTBOX_TABLE].where(
                (F.col("run_id") == decision.docket.run_id)
                & (F.col("recipe") == self.name)
            )
            new_actions = actions.join(
                existing_actions, ["subject", "route", "action"], "left_anti"
            ).select(actions.columns)
        step.append(OUTBOX_TABLE, new_actions)
        return replace(decision, verdicts=verdicts, actions=actions)

    def _enact(
        self, step: Step, decision: DecisionResult, policy: Policy
    ) -> DecisionResult:
        decision = self._append(step, decision, policy)
        if self.effects:
            self.effects(step, decision)
        return decision
