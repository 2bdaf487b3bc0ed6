"""Determine the resolution for newly received return lines."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import holds, zero_if_null, ratio, ratio_exceeds
from tillcraft.operators.stacking import first_true_condition, union_by_name
from tillcraft.plans.decisions.dockets import CaseBatch, Keys
from tillcraft.plans.decisions.focus import prune_to_cases
from tillcraft.plans.decisions.recipe import Recipe
from tillcraft.plans.decisions.return_effects import (
    RETURN_LINE_KEY,
    LINE_SUBJECT,
    RETURN_LINES_TABLE,
    advance_lines,
)
from tillcraft.plans.ledger.actions import (
    CARE_DEADLINE,
    SETTLEMENT_DEADLINE,
    Action,
    Deadline,
)
from tillcraft.plans.ledger.tasks import CARE_CASE
from tillcraft.plans.model.phases import with_purchase_details
from tillcraft.plans.model.stock import resolve_stock_table, with_stock
from tillcraft.plans.model.terms import (
    RETURNLESS_RESOLUTIONS,
    RETURN_REQUIRED_RESOLUTIONS,
    RESOLUTIONS,
    Policy,
    is_retailer_fault,
    is_late,
    return_line_value,
    with_request_value,
)
from tillcraft.settings import BUSINESS_DATE
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

REJECTION_ROUTES = ("reject_not_ours", "reject_late", "reject_abuse")

# Actions triggered once a line has a resolution, whether it was chosen by the rules or manually.
RESOLUTION_ACTIONS = (
    Action(RETURNLESS_RESOLUTIONS, "set_state", "settling"),
    Action(("refund_no_return",), "expect", "credit_note", due=SETTLEMENT_DEADLINE),
    Action(
        ("replacement_no_return",), "expect", "replacement", due=SETTLEMENT_DEADLINE
    ),
    Action(RETURN_REQUIRED_RESOLUTIONS, "set_state", "awaiting_goods"),
    Action(RETURN_REQUIRED_RESOLUTIONS, "notify_customer", "return-instructions"),
    Action(
        RETURN_REQUIRED_RESOLUTIONS, "expect", "inbound", due=Deadline("reminder_days")
    ),
)


def decide_returns(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = BUSINESS_DATE,
    policy: Policy = Policy(),
    keys: Keys = None,
    run_id: int | None = None,
) -> DataFrame:
    """Route the received lines, or those in ``keys``, to rejection, customer care, refund, replacement or exchange.

    Publishes verdicts, customer notices, each line's new state and resolution, and the resulting obligations.
    Customer care cases remain ``received`` until they are decided manually. Returns each line's route.
    """
    verdicts = DECIDE_RETURN.run(
        Workspace(spark, source, target), as_of, policy, keys, run_id
    )
    return verdicts.select(RETURN_LINE_KEY, "route", "share", "request_value")


def judge_requests(world: World, docket: CaseBatch, policy: Policy) -> DataFrame:
    """Assign the first matching route to each received line in the batch."""
    lines = docket.cases(
        docket.candidates(world, RETURN_LINES_TABLE, ["received"]), RETURN_LINE_KEY
    )
    join_keys = {
        RETURN_LINES_TABLE: {
            "rl_request_number": ["rl_request_number"],
            "rl_customer_sk": ["rl_customer_sk"],
        },
        "sales_line": {
            "sl_order_number": ["rr_order_number"],
            "sl_customer_sk": ["rl_customer_sk"],
        },
        "sales_order": {"so_order_number": ["rr_order_number"]},
        "customer_dim": {"c_customer_sk": ["rl_customer_sk"]},
        resolve_stock_table(world): {
            "inv_item_sk": ["rl_item_sk", "rl_requested_variant_sk"]
        },
    }
    world = prune_to_cases(world, lines, join_keys)
    lines = docket.totals_since(
        lines,
        _customer_turnover(world),
        "rl_customer_sk",
        "dated",
        policy.share_window_days,
    )
    lines = with_request_value(with_purchase_details(lines, world), world)
    lines = with_stock(lines, world, "rl_item_sk", "c_center_sk", "item_stock")
    lines = with_stock(
        lines, world, "rl_requested_variant_sk", "c_center_sk", "variant_stock"
    )

    returned_value = zero_if_null("returned")
    purchased_value = F.col("bought")
    quantity = F.col("rl_quantity")
    delivered_to_customer = (
        F.col("so_customer_sk") == F.col("rl_customer_sk")
    ) & F.col("so_delivered_date").isNotNull()
    route_conditions = {
        "reject_not_ours": ~holds(delivered_to_customer & F.col("bought_here")),
        "reject_late": is_late(F.col("day"), policy),
        "reject_abuse": ratio_exceeds(
            returned_value, purchased_value, policy.abuse_share
        ),
        "to_customer_care": F.col("request_value") > F.lit(policy.care_threshold),
        "refund_no_return": is_retailer_fault()
        & (return_line_value() < F.lit(policy.small_value)),
        "replacement_no_return": is_retailer_fault()
        & (zero_if_null("item_stock") >= quantity),
        "exchange": (F.col("rl_requested_resolution") == "exchange")
        & (zero_if_null("variant_stock") >= quantity),
    }
    routed_lines = lines.withColumn(
        "route", first_true_condition(route_conditions, otherwise="refund_after_return")
    )
    resolution = (
        F.when(F.col("route").isin(*RESOLUTIONS), F.col("route"))
        .otherwise(F.col("rl_way"))
        .alias("rl_way")
    )
    evidence_cols = (
        ratio(returned_value, purchased_value).alias("share"),
        "request_value",
        "rl_customer_sk",
        "rl_reason",
    )
    return routed_lines.select(
        RETURN_LINE_KEY, "day", "route", resolution, *evidence_cols, "rr_requested_date"
    )


def _customer_turnover(world: World) -> DataFrame:
    """Return dated ``returned`` and ``bought`` amounts per customer. Lines under evaluation count as returned."""
    returns = world["return_request_line"].where(F.col("rl_state") != "rejected")
    returns = returns.select("rl_customer_sk", "rr_requested_date", return_line_value())
    purchases = world["sales_line"].select(
        "sl_customer_sk", "sl_sold_date", "sl_ext_sales_price"
    )
    common_cols = ("rl_customer_sk", "dated")
    return union_by_name(
        [returns.toDF(*common_cols, "returned"), purchases.toDF(*common_cols, "bought")]
    )


DECIDE_RETURN = Recipe(
    name="decide_return",
    subject=LINE_SUBJECT,
    customer="rl_customer_sk",
    moves=RETURN_LINES_TABLE,
    task=CARE_CASE,
    judge=judge_requests,
    reasons={
        "reject_not_ours": "no delivered order of this customer has the item",
        "reject_late": "the {return_window_days} days since delivery have passed",
        "reject_abuse": "the customer returns {share} of their purchases, and the limit is {abuse_share}",
        "to_customer_care": "the request is worth {request_value}, more than {care_threshold}",
        "refund_no_return": "{rl_reason}, and worth less than {small_value}",
        "replacement_no_return": "{rl_reason}, and the home warehouse has the item",
        "exchange": "the home warehouse has the wanted variant",
        "refund_after_return": "the refund follows once the goods are back",
    },
    actions=(
        Action(REJECTION_ROUTES, "set_state", "rejected"),
        Action(REJECTION_ROUTES, "notify_customer", "return-rejected"),
        Action(
            ("to_customer_care",),
            "decide_way",
            "settling",
            approver="customer_care",
            due=CARE_DEADLINE,
        ),
        *RESOLUTION_ACTIONS,
    ),
    effects=partial(advance_lines, renew=True),
)
