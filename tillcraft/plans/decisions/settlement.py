"""Track return lines through credit note and refund, or replacement, until they are closed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.subjects import build_subject_key
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import explode_true_conditions
from tillcraft.operators.workdays import WorkingDays
from tillcraft.plans.decisions.dockets import CaseBatch, Keys
from tillcraft.plans.decisions.focus import prune_ledger_to_cases
from tillcraft.plans.decisions.recipe import DecisionResult, Recipe
from tillcraft.plans.decisions.return_effects import (
    RETURN_LINE_KEY,
    LINE_SUBJECT,
    RETURN_LINES_TABLE,
    advance_lines,
)
from tillcraft.plans.ledger.actions import SETTLEMENT_DEADLINE, Action
from tillcraft.plans.ledger.entries import active_line_obligations
from tillcraft.plans.model.terms import (
    REPLACEMENT_RESOLUTIONS,
    REFUND_RESOLUTIONS,
    Policy,
)
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target, World

# Maps each kind of settlement obligation to the ID column of the document that fulfils it.
DOCUMENT_ID_COLUMNS = {
    "credit_note": "cn_credit_note_id",
    "payment": "rp_payment_id",
    "replacement": "rs_shipment_id",
}
SETTLING_STATES = ("settling", "goods_received")


def settle_returns(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
    keys: Keys = None,
    run_id: int | None = None,
) -> DataFrame:
    """Detect new settlement documents, flag overdue ones and close settled lines.

    A line can match several routes at once. Publishes verdicts, reviews for finance and logistics with the open
    obligations in ``settle_details``, the closed lines and the updated obligations. Returns each line's routes.
    """
    return SETTLE.run(
        Workspace(spark, source, target), as_of, policy, keys, run_id
    ).select(RETURN_LINE_KEY, "route", "max_late")


def lines_awaiting_settlement(world: World, docket: CaseBatch) -> DataFrame:
    """Return the lines in the batch that are awaiting settlement documents."""
    return docket.cases(
        docket.candidates(world, RETURN_LINES_TABLE, SETTLING_STATES), RETURN_LINE_KEY
    )


def judge_settlement(world: World, docket: CaseBatch, policy: Policy) -> DataFrame:
    """Route the batch's settling lines. ``max_late`` counts working days since the earliest active due date."""
    lines = lines_awaiting_settlement(world, docket)
    world = prune_ledger_to_cases(world, lines, build_subject_key(LINE_SUBJECT))
    pending_flags = [
        F.bool_or(F.col("kind") == kind).alias(f"awaits_{kind}")
        for kind in DOCUMENT_ID_COLUMNS
    ]
    obligations = (
        active_line_obligations(world, list(DOCUMENT_ID_COLUMNS))
        .groupBy(RETURN_LINE_KEY)
        .agg(F.min("due").alias("due"), *pending_flags)
    )
    days_overdue = WorkingDays(world).between(F.col("due"), F.col("day"))
    lines = lines.join(obligations, RETURN_LINE_KEY, "left").withColumn(
        "max_late", days_overdue
    )

    has_document = {
        kind: F.col(column).isNotNull() for kind, column in DOCUMENT_ID_COLUMNS.items()
    }
    is_refund = F.col("rl_way").isin(*REFUND_RESOLUTIONS)
    is_replacement = F.col("rl_way").isin(*REPLACEMENT_RESOLUTIONS)
    is_overdue = F.col("max_late") > 0
    routes = {
        "credit_note_issued": has_document["credit_note"] & F.col("awaits_credit_note"),
        "money_received": has_document["payment"] & F.col("awaits_payment"),
        "goods_shipped": has_document["replacement"] & F.col("awaits_replacement"),
        "money_overdue": is_refund & ~has_document["payment"] & is_overdue,
        "goods_overdue": is_replacement & ~has_document["replacement"] & is_overdue,
        "closed": (is_refund & has_document["payment"])
        | (is_replacement & has_document["replacement"]),
    }
    evidence_columns = (
        "max_late",
        "rl_way",
        "rl_customer_sk",
        *DOCUMENT_ID_COLUMNS.values(),
    )
    return lines.select(
        RETURN_LINE_KEY,
        "day",
        explode_true_conditions(routes).alias("route"),
        *evidence_columns,
    )


def _apply_effects(step: Step, decided: DecisionResult) -> None:
    overdue = decided.verdicts.where(
        F.col("route").isin("money_overdue", "goods_overdue")
    )
    reviews = overdue.groupBy(RETURN_LINE_KEY, "route").agg(
        F.max_by("run_id", "as_of").alias("run_id")
    )
    world = prune_ledger_to_cases(
        decided.world, overdue, build_subject_key(LINE_SUBJECT)
    )
    open_obligations = lookup(
        active_line_obligations(world, list(DOCUMENT_ID_COLUMNS)),
        reviews,
        RETURN_LINE_KEY,
        "inner",
    )
    step.append(
        "settle_details",
        open_obligations.select(
            "run_id", "subject", "route", "entry_id", "kind", "due"
        ).distinct(),
    )
    advance_lines(step, decided)


SETTLE = Recipe(
    name="settle",
    subject=LINE_SUBJECT,
    customer="rl_customer_sk",
    moves=RETURN_LINES_TABLE,
    judge=judge_settlement,
    reasons={
        "credit_note_issued": "credit note {cn_credit_note_id} has been written",
        "money_received": "payment {rp_payment_id} has gone out",
        "goods_shipped": "shipment {rs_shipment_id} has gone out",
        "money_overdue": "no refund {max_late} working days after it was due",
        "goods_overdue": "no replacement {max_late} working days after it was due",
        "closed": "the customer has what {rl_way} promised",
    },
    actions=(
        Action(("credit_note_issued",), "fulfil", "credit_note"),
        Action(("credit_note_issued",), "expect", "payment", due=SETTLEMENT_DEADLINE),
        Action(("money_received",), "fulfil", "payment"),
        Action(("goods_shipped",), "fulfil", "replacement"),
        Action(("money_overdue",), "review", "finance"),
        Action(("goods_overdue",), "review", "logistics"),
        Action(("closed",), "set_state", "closed"),
    ),
    effects=_apply_effects,
)
