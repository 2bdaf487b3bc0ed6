"""Helpers for monetary amounts, ratios and flags. Amounts stay decimal; a zero or null denominator yields null."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum, or null if there are no values. The decimal type does not widen on re-aggregation."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def holds(condition: Column | str) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array from a single literal to avoid one JVM call per element. Must not be empty."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def round_to_whole_units(amount: Column | str) -> Column:
    """Round an amount to whole currency units, with ties away from zero."""
    return F.round(amount).cast("decimal(22,0)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since dividing high-precision decimals would keep only six decimal places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(current: Column, prior: Column) -> Column:
    """Return the unrounded percentage change from ``prior`` to ``current``."""
    return ratio(current - prior, prior) * 100


def rounded_ratio(
    numerator: Column, denominator: Column, places: int, precision: int = 18
) -> Column:
    """Return ``numerator / denominator`` rounded exactly, with ties away from zero.

    Decimal division already rounds its result, so double rounding can turn 0.00499999 into 0.01. Integer division
    truncates instead, and one guard digit is enough to round correctly.
    """
    scaled = numerator.cast("decimal(26,2)") * 10 ** (places + 1)
    truncated = F.call_function(
        "div", scaled, F.nullifzero(denominator.cast("decimal(26,2)"))
    )
    return F.round(truncated * F.lit(Decimal(1).scaleb(-places - 1)), places).cast(
        f"decimal({precision},{places})"
    )


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to two decimal places."""
    return rounded_ratio(numerator * 100, denominator, places=2)


def ratio_exceeds(numerator: Column, denominator: Column, threshold: Decimal) -> Column:
    """Check ``numerator / denominator > threshold`` in exact arithmetic to avoid rounding errors at the boundary."""
    scaled_threshold = denominator * F.lit(threshold)
    return F.when(denominator > 0, numerator > scaled_threshold).when(
        denominator < 0, numerator < scaled_threshold
    )
