"""Reconcile two data sources by key."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import holds, money_sum
from tillcraft.operators.stacking import first_true_condition
from tillcraft.sources.world import Source, World


def find_mismatches(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    values_match: Column,
    *,
    only_left: str,
    only_right: str
) -> DataFrame:
    """Return the keys where two DataFrames differ, with both sides' columns and a ``finding``.

    The finding is ``only_left`` or ``only_right`` for a key present on just one side, or ``different`` if
    ``values_match`` is false or null. Keys must be unique and non-null on each side, and non-key column names must
    not overlap.
    """
    joined = left.withColumn("_left", F.lit(True)).join(
        right.withColumn("_right", F.lit(True)), list(join_keys), "full"
    )
    findings = {
        only_left: F.col("_right").isNull(),
        only_right: F.col("_left").isNull(),
        "different": ~holds(values_match),
    }
    value_columns = [
        name for name in (*left.columns, *right.columns) if name not in join_keys
    ]
    return joined.select(
        *join_keys, first_true_condition(findings).alias("finding"), *value_columns
    ).where(F.col("finding").isNotNull())


def within_tolerance(left: Column, right: Column, tolerance: Decimal) -> Column:
    """Check whether two values differ by at most ``tolerance`` times the larger magnitude. Two zeros or two nulls match."""
    is_close = F.abs(left - right) <= F.greatest(F.abs(left), F.abs(right)) * F.lit(
        tolerance
    )
    return left.eqNullSafe(right) | is_close


def reconcile_order_values(
    spark: SparkSession, source: Source, *, tolerance: Decimal = Decimal("0.001")
) -> DataFrame:
    """Find orders whose value differs from the sum of their lines, orders without lines, and lines without an order."""
    world = World.open(spark, source)
    headers = (
        world["sales_order"]
        .select("so_order_number", "so_value")
        .toDF("order_number", "header_value")
    )
    lines = world["sales_line"].groupBy(F.col("sl_order_number").alias("order_number"))
    lines = lines.agg(money_sum("sl_ext_sales_price").alias("lines_value"))
    values_match = within_tolerance(
        F.col("header_value"), F.col("lines_value"), tolerance
    )
    return find_mismatches(
        headers,
        lines,
        ["order_number"],
        values_match,
        only_left="no_lines",
        only_right="no_header",
    )
