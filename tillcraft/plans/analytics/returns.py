"""Reports on product return volumes, reasons and processing status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.dates import period_start
from tillcraft.functions.numbers import money_sum
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import first_true_condition
from tillcraft.plans.model.entities import join_related
from tillcraft.plans.model.terms import (
    filter_facts,
    return_line_value,
    with_category,
    with_name,
)
from tillcraft.sources.world import Source, World


def returns_by_reason(
    spark: SparkSession,
    source: Source,
    *,
    channel: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Aggregate return lines, units and amounts per channel, year and reason text. Undated returns have a null year."""
    world = World.open(spark, source)
    returns = (
        world.dated("returns_fact", "left")
        if years is None
        else filter_facts(world, "returns_fact", years=years)
    )
    if channel is not None:
        returns = returns.where(F.col("channel") == channel)
    return (
        with_name(returns, world, "reason", "reason_sk")
        .groupBy("channel", "d_year", F.rtrim("reason").alias("reason"))
        .agg(
            F.count("*").alias("return_lines"),
            F.sum("return_quantity").alias("return_qty"),
            money_sum("return_amt").alias("return_amt"),
        )
    )


def returns_monthly_by_category(
    spark: SparkSession, source: Source, *, grain: str = "month"
) -> DataFrame:
    """Aggregate return requests, lines, units, value and open lines per category and month (or other ``grain``).

    A request that spans multiple categories is counted in each. A line is open until it is closed or rejected.
    """
    world = World.open(spark, source)
    return (
        with_category(world["return_request_line"], world, "rl_item_sk")
        .groupBy(
            "category",
            period_start(F.col("rr_requested_date"), grain).alias(f"{grain}_start"),
        )
        .agg(
            F.count_distinct("rl_request_number").alias("requests"),
            F.count("*").alias("line_count"),
            F.sum("rl_quantity").alias("units"),
            money_sum(return_line_value()).alias("amount"),
            F.count_if(~F.col("rl_state").isin("closed", "rejected")).alias(
                "open_lines"
            ),
        )
    )


def return_request_state(spark: SparkSession, source: Source) -> DataFrame:
    """Derive request state: ``received`` if any line is undecided, ``closed`` if all are terminal, else ``decided``."""
    line_state = F.col("rl_state")
    state_conditions = {
        "received": F.bool_or(line_state == "received"),
        "closed": F.bool_and(line_state.isin("rejected", "not_returned", "closed")),
    }
    requests = World.open(spark, source)["return_request_line"].groupBy(
        "rl_request_number"
    )
    return requests.agg(
        first_true_condition(state_conditions, otherwise="decided").alias(
            "request_state"
        ),
        F.count("*").alias("line_count"),
        money_sum(return_line_value()).alias("request_value"),
    )


def returns_review(spark: SparkSession, source: Source) -> DataFrame:
    """Build the quarterly review's work list: one row per return line receipt, or one row for a line without any."""
    lines = join_related(
        World.open(spark, source), "return_line", ["item", "receipt"], how="left"
    )
    return lines.where(F.col("item_id").isNotNull()).select(
        "request_number",
        "line_id",
        "requested",
        "category",
        "line_state",
        "amount",
        "receipt_id",
        "received",
    )


def returns_review_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests per category and quarter: total, with a receipt, undecided and open.

    ``amount`` is the total of the :func:`returns_review` rows, so a line is counted once for each of its receipts.
    """
    world = World.open(spark, source)
    group_cols = ["category", "quarter_start"]
    requests = (
        with_category(world["return_request_line"], world, "rl_item_sk")
        .withColumn("quarter_start", F.trunc("rr_requested_date", "quarter"))
        .groupBy(*group_cols, "rl_request_number")
        .agg(
            F.bool_or(F.array_max("receipts.received_date").isNotNull()).alias(
                "has_receipt"
            ),
            F.sum(return_line_value() * F.greatest(F.size("receipts"), F.lit(1))).alias(
                "amount"
            ),
        )
    )
    return (
        lookup(
            requests, return_request_state(spark, world), "rl_request_number", "inner"
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("requests"),
            F.count_if("has_receipt").alias("with_receipt"),
            F.count_if(F.col("request_state") == "received").alias("undecided"),
            F.count_if(F.col("request_state") != "closed").alias("open_requests"),
            money_sum("amount").alias("amount"),
        )
    )
