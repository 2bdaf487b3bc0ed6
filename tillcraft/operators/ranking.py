"""Per-group ranking and selection. Each map task prunes or pre-aggregates its partition before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.functions.hashing import draw
from tillcraft.operators.ordering import (
    SortOrder,
    with_global_row_number,
    with_running_aggregates,
)


def top_per_group(
    rows: DataFrame,
    per: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1. Each map task emits at most ``k`` rows per group."""
    ranked = rows.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    )
    return ranked.where(F.col(output_col) <= k)


def latest_per_group(
    rows: DataFrame,
    per: Sequence[str],
    order_by: Sequence[str],
    *,
    keep_ties: bool = False
) -> DataFrame:
    """Return the row with the greatest ``order_by`` in each group, or all tied rows if ``keep_ties`` is set.

    Null keys form their own group. Nulls in ``order_by`` are treated as oldest.
    """
    window = Window.partitionBy(*per).orderBy(
        *[F.col(name).desc_nulls_last() for name in order_by]
    )
    rank = F.rank() if keep_ties else F.row_number()
    return (
        rows.withColumn("_place", rank.over(window)).where("_place = 1").drop("_place")
    )


def mode_per_group(
    rows: DataFrame,
    per: Sequence[str],
    values: Mapping[str, Column],
    extra_aggs: Mapping[str, tuple[Callable[[Column], Column], Column]] | None = None,
) -> DataFrame:
    """Compute the per-group mode of several same-typed expressions, ignoring nulls. Ties go to the lowest value.

    Values are counted with a distributed aggregation, whereas Spark's ``mode`` holds all distinct values of a group in
    one task's memory. ``extra_aggs`` maps output names to (function, expression) pairs for sums, minimums or maximums
    to compute in the same pass. Without ``extra_aggs``, groups with only null values are omitted.
    """
    extra_aggs = extra_aggs or {}
    exploded = rows.select(
        "*", F.posexplode(F.array(*values.values())).alias("_which", "_value")
    )
    if not extra_aggs:
        exploded = exploded.dropna(subset="_value")
    partial_aggs = [
        agg_fn(F.when(F.col("_which") == 0, value)).alias(name)
        for name, (agg_fn, value) in extra_aggs.items()
    ]
    value_counts = exploded.groupBy(*per, "_which", "_value").agg(
        F.count("*").alias("count"), *partial_aggs
    )
    sort_key = F.when(F.col("_value").isNotNull(), F.struct(-F.col("count"), "_value"))
    modes = [
        F.min(F.when(F.col("_which") == index, sort_key))["_value"].alias(name)
        for index, name in enumerate(values)
    ]
    return value_counts.groupBy(*per).agg(
        *[agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in extra_aggs.items()],
        *modes
    )


def discrete_median(
    rows: DataFrame, per: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Return each group's exact weighted lower median: the value at position ceil(n/2), where n is the total weight.

    ``rows`` must have one row per group and value, with a positive ``weight``.
    """
    cumulative = with_running_aggregates(
        rows,
        per,
        [value],
        sums={"_through": F.col(weight)},
        totals={"_total": F.col(weight)},
    )
    is_median = (F.col("_through") * 2 >= F.col("_total")) & (
        (F.col("_through") - F.col(weight)) * 2 < F.col("_total")
    )
    return cumulative.where(is_median).select(*per, value)


def exact_sample(
    rows: DataFrame, keys: Sequence[str], n: int, salt: str, output_col: str = "draw_no"
) -> DataFrame:
    """Sample exactly ``n`` rows, or all if there are fewer, numbered in order of the salted hash of their keys.

    A smaller sample is a prefix of a larger one. Only rows whose hash is below a threshold are sorted; in the
    unlikely case that too few qualify, the threshold is raised.
    """
    key_hash = draw(salt, *keys)
    row_count = rows.count()
    fraction = min(1.0, (2 * n + 100) / max(row_count, 1))
    while fraction < 1 and rows.where(key_hash < _hash_threshold(fraction)).count() < n:
        fraction = min(1.0, fraction * 4)
    candidates = (
        rows.where(key_hash < _hash_threshold(fraction)) if fraction < 1 else rows
    )
    sample = with_global_row_number(candidates, [key_hash, *keys], output_col).where(
        F.col(output_col) <= n
    )
    return sample.withColumn(output_col, F.col(output_col).cast("int"))


def _hash_threshold(fraction: float) -> int:
    return int(fraction * 2**64) - 2**63
