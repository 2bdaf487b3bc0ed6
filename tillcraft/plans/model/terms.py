"""Shared business definitions that keep reports and decisions consistent."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.functions.numbers import TOTAL_TYPE, money_sum
from tillcraft.operators.joins import lookup
from tillcraft.sources.world import World

PENDING_STATES = ("placed", "held")
FAULT_REASONS = ("damaged", "did_not_arrive")

# Return resolutions, grouped by what the customer receives and by whether the goods must be returned first.
REFUND_RESOLUTIONS = ("refund_no_return", "refund_after_return")
REPLACEMENT_RESOLUTIONS = ("replacement_no_return", "exchange")
RETURN_REQUIRED_RESOLUTIONS = ("exchange", "refund_after_return")
RETURNLESS_RESOLUTIONS = ("refund_no_return", "replacement_no_return")
RESOLUTIONS = (*RETURN_REQUIRED_RESOLUTIONS, *RETURNLESS_RESOLUTIONS)


@dataclass(frozen=True)
class Policy:
    """Business rule thresholds and the locale for outbox messages. Monetary amounts are in the dataset's currency."""

    locale: str = "en"

    price_tolerance: Decimal = Decimal("0.01")
    confirmation_threshold: Decimal = Decimal(50_000)
    large_order: Decimal = Decimal(1_000_000)
    approval_working_days: int = 2

    return_window_days: int = 30
    share_window_days: int = 365
    abuse_share: Decimal = Decimal("0.40")
    small_value: Decimal = Decimal(15)
    care_threshold: Decimal = Decimal(500)
    care_working_days: int = 3
    reminder_days: int = 14
    expiry_days: int = 30
    settlement_working_days: int = 5

    demand_weeks: int = 8
    cover_weeks: int = 3
    order_up_to_weeks: int = 6

    quiet_months: int = 12
    active_orders: int = 4
    mail_window_days: int = 92

    def with_money_scaled(self, factor: int) -> "Policy":
        """Return a copy with the order and return routing thresholds multiplied by ``factor``, for another currency."""
        threshold_fields = ("confirmation_threshold", "small_value", "care_threshold")
        return replace(
            self, **{name: getattr(self, name) * factor for name in threshold_fields}
        )


POLICIES = {"us": Policy(), "cz": Policy(locale="cs").with_money_scaled(25)}


def is_pending() -> Column:
    """Check whether an order is awaiting release."""
    return F.col("so_state").isin(*PENDING_STATES)


def is_overdue(as_of: Column) -> Column:
    """Check whether an order's invoice is open and past due. An invoice due on ``as_of`` is not overdue."""
    return (F.col("inv_status") == "open") & (F.col("inv_due") < as_of)


def open_amount() -> Column:
    """Return the outstanding balance of an order's invoice."""
    return F.col("inv_amount") - F.col("inv_paid")


def return_line_value() -> Column:
    """Compute a return line's value as quantity times unit price."""
    return (F.col("rl_quantity") * F.col("rl_unit_price")).cast(TOTAL_TYPE)


def is_retailer_fault() -> Column:
    """Check whether a line's return reason is the retailer's fault."""
    return F.col("rl_reason").isin(*FAULT_REASONS)


def is_late(as_of: Column, policy: Policy) -> Column:
    """Check whether the order's return window, counted from delivery, has expired."""
    return F.datediff(as_of, "so_delivered_date") > policy.return_window_days


def received_quantity(predicate: Callable[[Column], Column]) -> Column:
    """Sum the quantities of a return line's receipts that match ``predicate``; 0 if none match."""
    matching_receipts = F.filter(
        "receipts", lambda receipt: predicate(receipt) & receipt["quantity"].isNotNull()
    )
    total = F.aggregate(
        matching_receipts,
        F.lit(0).cast("bigint"),
        lambda acc, receipt: acc + receipt["quantity"],
    )
    return F.coalesce(total, F.lit(0))


def filter_facts(
    world: World,
    fact_table: str,
    channel: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return a fact table with its date attributes, filtered by channel and years. ``None`` disables a filter."""
    df = (
        world.dated(fact_table)
        if years is None
        else world.during(fact_table, F.col("d_year").isin(*years))
    )
    return df if channel is None else df.where(F.col("channel") == channel)


def week_number(world: World, year: Column | int) -> Column:
    """Convert ``d_week_seq`` to a week number, where week 1 contains 1 January of ``year``."""
    year_starts = (
        world["date_dim"]
        .where("dayofyear(d_date) = 1")
        .select("d_year", "d_week_seq")
        .collect()
    )
    first_week_by_year = F.from_json(
        F.lit(json.dumps(dict(year_starts))), "map<string, int>"
    )
    return (
        F.col("d_week_seq")
        - F.try_element_at(first_week_by_year, F.lit(year).cast("string"))
        + 1
    )


def with_category(
    df: DataFrame, world: World, item_col: str = "item_sk", how: str = "inner"
) -> DataFrame:
    """Add the item's trimmed ``category``. The default inner join drops rows with no matching item."""
    categories = world["item_dim"].select(
        F.col("i_item_sk").alias(item_col), F.rtrim("i_category").alias("category")
    )
    return lookup(
        df, world.broadcast_if_small(categories, "item_dim", narrow=True), item_col, how
    )


def with_customer(
    df: DataFrame, world: World, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Add customer columns by joining on ``customer_sk``. The default inner join drops rows with no matching customer."""
    customers = world["customer_dim"].select(
        F.col("c_customer_sk").alias("customer_sk"), *columns
    )
    return lookup(df, customers, "customer_sk", how)


def with_request_value(lines: DataFrame, world: World) -> DataFrame:
    """Add ``request_value``, the total value of all lines in the same return request, regardless of state."""
    requests = world["return_request_line"].groupBy("rl_request_number")
    return lookup(
        lines,
        requests.agg(money_sum(return_line_value()).alias("request_value")),
        "rl_request_number",
    )


def with_name(
    df: DataFrame, world: World, kind: str, join_key: str, how: str = "inner"
) -> DataFrame:
    """Look up the stored warehouse, store or reason name by ``join_key`` and add it as a column named after ``kind``."""
    return df.join(
        world.master(kind).select(
            F.col("sk").alias(join_key), F.col("name").alias(kind)
        ),
        join_key,
        how,
    )
