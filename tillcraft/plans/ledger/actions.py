"""Derive actions from verdicts. Actions are ``outbox`` rows for downstream systems to execute; nothing is sent here."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.functions.text import email_address, render, render_selected_template
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import first_true_condition, union_with_label
from tillcraft.operators.workdays import WorkingDays
from tillcraft.plans.ledger.entries import ACTIVE_OBLIGATION_STATES, OBLIGATION_COLUMNS
from tillcraft.plans.model.terms import Policy
from tillcraft.sources.world import World

OUTBOX_TABLE = "outbox"
OBLIGATION_ACTIONS = ("expect", "fulfil", "cancel")
EMAIL_ACTIONS = ("notify_customer", "emit")

_ACTION_DETAILS_SCHEMA = "struct<action: string, argument: string, approver: string, days: int, working_days: int>"

# Message templates by locale: one per action, plus the due date and approver clauses.
MESSAGE_TEMPLATES = {
    "en": {
        "release": "Would release order {subject} for shipping",
        "release_confirmed": "Would release order {subject} for shipping",
        "hold": "Would hold order {subject} for {argument}",
        "withdraw_hold": "Would withdraw the hold of order {subject} for {argument}",
        "set_state": "Would move {subject} to {argument}",
        "decide_way": "Would have the way of {subject} chosen and move it to {argument}",
        "expect": "Would expect the {argument} of {subject}",
        "fulfil": "Would mark the {argument} of {subject} as done",
        "cancel": "Would stop waiting for the {argument} of {subject}",
        "notify": "Would tell {argument} about {subject}",
        "review": "Would ask {argument} to review {subject}",
        "notify_customer": "Would mail {argument} to the customer behind {subject}",
        "emit": "Would mail the {argument} offer to {subject}",
        "handoff": "Would hand {subject} over to {argument}",
        "due": "due {due}",
        "approver": "once approved by {approver}",
    },
    "cs": {
        "release": "Objednávka {subject} by šla k expedici",
        "release_confirmed": "Objednávka {subject} by šla k expedici",
        "hold": "Objednávka {subject} by čekala na oddělení {argument}",
        "withdraw_hold": "Objednávka {subject} by už nečekala na oddělení {argument}",
        "set_state": "Řádek {subject} by přešel do stavu {argument}",
        "decide_way": "Řádek {subject} by po volbě postupu přešel do stavu {argument}",
        "expect": "U řádku {subject} by se čekalo na {argument}",
        "fulfil": "U řádku {subject} by byl splněn závazek {argument}",
        "cancel": "U řádku {subject} by se přestalo čekat na {argument}",
        "notify": "Role {argument} by dostala zprávu o {subject}",
        "review": "Role {argument} by dostala k posouzení {subject}",
        "notify_customer": "Zákazník by k {subject} dostal e-mail {argument}",
        "emit": "Zákazník {subject} by dostal nabídku {argument}",
        "handoff": "Návrh {subject} by převzal proces {argument}",
        "due": "termín {due}",
        "approver": "po schválení rolí {approver}",
    },
}


@dataclass(frozen=True)
class Deadline:
    """An action's time limit, in calendar or working days, read from the policy attribute named by ``field``."""

    field: str
    working_days: bool = False


APPROVAL_DEADLINE = Deadline("approval_working_days", working_days=True)
CARE_DEADLINE = Deadline("care_working_days", working_days=True)
SETTLEMENT_DEADLINE = Deadline("settlement_working_days", working_days=True)


@dataclass(frozen=True)
class Action:
    """A rule that maps verdicts on ``routes`` to an action, optionally only for lines whose resolution is ``way``."""

    routes: tuple[str, ...]
    action: str
    argument: str | None = None
    approver: str | None = None
    due: Deadline | None = None
    way: str | None = None

    def applies(self) -> Column:
        """Return a predicate matching the verdicts that trigger this action."""
        matches_route = F.col("route").isin(*self.routes)
        return (
            matches_route & (F.col("rl_way") == self.way) if self.way else matches_route
        )

    def details(self, policy: Policy) -> Column:
        """Return this action as a struct literal."""
        days = self.due and getattr(policy, self.due.field)
        day_offsets = (
            (None, days) if self.due and self.due.working_days else (days, None)
        )
        fields = (self.action, self.argument, self.approver, *day_offsets)
        values = ", ".join("NULL" if value is None else repr(value) for value in fields)
        return F.expr(f"CAST(struct({values}) AS {_ACTION_DETAILS_SCHEMA})")


def plan_actions(
    verdicts: DataFrame,
    rules: Sequence[Action],
    world: World,
    policy: Policy,
    customer_col: str | None = None,
) -> DataFrame:
    """Explode verdicts into outbox rows with a recipient, due date and message. Due dates are relative to ``day``.

    Tasks are addressed to their approver and notifications to their role. Emails are addressed to the customer in
    ``customer_col``, and have a null recipient if that customer is not in the customer dimension.
    """
    verdict_cols = ("run_id", "recipe", "as_of", "subject", "route")
    action = F.col("action")
    planned = F.array_compact(
        F.array(*[F.when(rule.applies(), rule.details(policy)) for rule in rules])
    )
    customer_sk = (
        (F.col(customer_col) if customer_col else F.lit(None))
        .cast("bigint")
        .alias("customer_sk")
    )
    actions = verdicts.select(*verdict_cols, "day", customer_sk, F.inline(planned))
    due = F.date_add("day", "days")
    if any(rule.due and rule.due.working_days for rule in rules):
        actions = WorkingDays(world).shift(
            actions, F.col("day"), F.col("working_days"), "working_due"
        )
        due = F.coalesce(due, "working_due")
    recipient = F.coalesce(
        "approver", F.when(action.isin("notify", "review"), F.col("argument"))
    )
    if customer_col and any(rule.action in EMAIL_ACTIONS for rule in rules):
        customers = world["customer_dim"].select(
            F.col("c_customer_sk").alias("customer_sk"), F.lit(True).alias("known")
        )
        actions = lookup(actions, customers, "customer_sk")
        is_deliverable = action.isin(*EMAIL_ACTIONS) & F.col("known")
        recipient = F.when(is_deliverable, email_address("customer_sk")).otherwise(
            recipient
        )

    templates = MESSAGE_TEMPLATES[policy.locale]
    clauses = [
        F.when(F.col(name).isNotNull(), render(templates[name]))
        for name in ("due", "approver")
    ]
    message = F.concat_ws(
        ", ",
        render_selected_template(
            "action", {rule.action: templates[rule.action] for rule in rules}
        ),
        *clauses,
    )
    detail_cols = (
        "action",
        "argument",
        "approver",
        "customer_sk",
        recipient.alias("recipient"),
        due.alias("due"),
    )
    return actions.select(*verdict_cols, *detail_cols).withColumn("sentence", message)


def obligation_changes(
    obligations: DataFrame, actions: DataFrame, renew: bool = False
) -> DataFrame:
    """Return the obligations opened or ended by ``expect``, ``fulfil`` and ``cancel`` actions, labelled by ``change``.

    Only active obligations can end, and fulfilment takes precedence over cancellation. Unless ``renew`` is set, as for
    a line's first decision, an obligation is opened only if its subject has never had one of that kind, which makes
    applying the actions idempotent. A payment already made by the time it is expected is opened as fulfilled.
    """
    join_keys = ["subject", "kind"]
    action = F.col("action")
    requested = actions.where(action.isin(*OBLIGATION_ACTIONS)).groupBy(
        "subject", F.col("argument").alias("kind")
    )
    end_conditions = {
        "fulfilled": F.bool_or(action == "fulfil"),
        "cancelled": F.bool_or(action == "cancel"),
    }
    requested = requested.agg(
        first_true_condition(end_conditions).alias("end"),
        F.min(F.when(action == "expect", F.col("due"))).alias("expected_by"),
        F.min(F.when(action == "expect", F.col("as_of"))).alias("expected_since"),
    )
    matched = lookup(obligations, requested, join_keys, "inner")
    ended = matched.where(
        F.col("end").isNotNull() & F.col("state").isin(*ACTIVE_OBLIGATION_STATES)
    )
    ended = ended.withColumn("state", F.col("end"))

    opened = requested.where("expected_since IS NOT NULL")
    if not renew:
        opened = opened.join(
            matched.select(join_keys).distinct(), join_keys, "left_anti"
        )
    state = F.when(
        (F.col("kind") == "payment") & (F.col("end") == "fulfilled"), "fulfilled"
    ).otherwise("open")
    opened = opened.withColumns(
        {
            "due": F.col("expected_by"),
            "state": state,
            "written_at": F.col("expected_since"),
        }
    )
    return union_with_label(
        "change", {"ended": ended.distinct(), "opened": opened}
    ).select(*OBLIGATION_COLUMNS, "change")
