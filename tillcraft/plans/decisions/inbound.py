"""Monitor return lines that are awaiting inbound goods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.dates import age_days, utc_date
from tillcraft.functions.subjects import subject_key, build_subject_key
from tillcraft.operators.stacking import first_true_condition, union_by_name
from tillcraft.plans.decisions.dockets import CaseBatch, Keys
from tillcraft.plans.decisions.focus import prune_ledger_to_cases
from tillcraft.plans.decisions.recipe import Recipe
from tillcraft.plans.decisions.return_effects import (
    RETURN_LINE_KEY,
    LINE_SUBJECT,
    RETURN_LINES_TABLE,
    advance_lines,
)
from tillcraft.plans.ledger.actions import SETTLEMENT_DEADLINE, Action
from tillcraft.plans.ledger.entries import active_line_obligations, verdicts
from tillcraft.plans.model.terms import Policy, received_quantity
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World


def monitor_inbound(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
    keys: Keys = None,
    run_id: int | None = None,
) -> DataFrame:
    """Complete fully received return lines, flag damage, send a one-time reminder, or expire the return.

    Publishes verdicts, reminders, reviews, line state transitions and obligation changes. Returns the lines that were
    assigned a route; lines that are still within their deadline and need no action are omitted.
    """
    verdicts_df = MONITOR_INBOUND.run(
        Workspace(spark, source, target), as_of, policy, keys, run_id
    )
    return verdicts_df.select(
        RETURN_LINE_KEY, "route", "qty_ok", "qty_bad", "days_open"
    )


def lines_awaiting_goods(world: World, docket: CaseBatch) -> DataFrame:
    """Return the batch's lines that are awaiting goods and have an active inbound obligation.

    Adds ``since``, when the oldest such obligation was written, and ``reminders``, the number of reminders so far.
    """
    lines = docket.cases(
        docket.candidates(world, RETURN_LINES_TABLE, ["awaiting_goods"]),
        RETURN_LINE_KEY,
    )
    world = prune_ledger_to_cases(world, lines, build_subject_key(LINE_SUBJECT))
    reminders = verdicts(world).where("recipe = 'monitor_inbound' AND route = 'remind'")
    ledger_dfs = [
        active_line_obligations(world, ["inbound"]).select(
            RETURN_LINE_KEY, "written_at"
        ),
        reminders.select(subject_key("line_id").alias(RETURN_LINE_KEY), "route"),
    ]
    line_stats = (
        union_by_name(ledger_dfs)
        .groupBy(RETURN_LINE_KEY)
        .agg(F.min("written_at").alias("since"), F.count("route").alias("reminders"))
    )
    return lines.join(line_stats.dropna(), RETURN_LINE_KEY)


def judge_inbound(world: World, docket: CaseBatch, policy: Policy) -> DataFrame:
    """Assign the first matching route to each line awaiting goods, dropping lines that match none."""
    quantities = {
        "qty_ok": received_quantity(lambda receipt: receipt["condition"] == "ok"),
        "qty_bad": received_quantity(lambda receipt: receipt["condition"] != "ok"),
    }
    days_open = age_days(utc_date("since"), F.col("day"))
    lines = lines_awaiting_goods(world, docket).withColumns(
        {**quantities, "days_open": days_open}
    )

    route_conditions = {
        "complete": F.col("qty_ok") >= F.col("rl_quantity"),
        "damaged": (F.col("qty_bad") > 0) | (F.col("qty_ok") > 0),
        "expired": F.col("days_open") > policy.expiry_days,
        "remind": (F.col("days_open") > policy.reminder_days)
        & (F.col("reminders") == 0),
    }
    evidence_cols = (
        *quantities,
        "days_open",
        "rl_quantity",
        "rl_way",
        "rl_customer_sk",
    )
    return lines.select(
        RETURN_LINE_KEY,
        "day",
        first_true_condition(route_conditions).alias("route"),
        *evidence_cols,
    ).dropna(subset="route")


MONITOR_INBOUND = Recipe(
    name="monitor_inbound",
    subject=LINE_SUBJECT,
    customer="rl_customer_sk",
    moves=RETURN_LINES_TABLE,
    judge=judge_inbound,
    reasons={
        "complete": "all {rl_quantity} units came back in good condition",
        "damaged": "of {rl_quantity} units, {qty_ok} came back in good condition and {qty_bad} did not",
        "expired": "no goods for {days_open} days, more than the {expiry_days} allowed",
        "remind": "no goods for {days_open} days",
    },
    actions=(
        Action(("complete",), "set_state", "goods_received"),
        Action(("complete",), "fulfil", "inbound"),
        Action(
            ("complete",),
            "expect",
            "credit_note",
            due=SETTLEMENT_DEADLINE,
            way="refund_after_return",
        ),
        Action(
            ("complete",),
            "expect",
            "replacement",
            due=SETTLEMENT_DEADLINE,
            way="exchange",
        ),
        Action(("damaged",), "review", "customer_care"),
        Action(("expired",), "set_state", "not_returned"),
        Action(("expired",), "cancel", "inbound"),
        Action(("remind",), "notify_customer", "return-reminder"),
    ),
    effects=advance_lines,
)
