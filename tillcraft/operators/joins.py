"""Many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.operators.stacking import union_by_name


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to ``lookup_df``, which has one or a few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise both sides are shuffled, and adaptive query
    execution (AQE) splits skewed partitions. AQE only does so if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning, which rules out the common cases of joining to an
    aggregate or aggregating by the key afterwards. Adding a hash of the keys to the join keys satisfies both
    conditions regardless of the surrounding plan. The hash comes first so the sort rarely has to compare the keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*keys).alias("_key_hash")
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"lookup keys {mismatched_keys} must have the same type on both sides"
        )
    joined = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def apply_updates(
    df: DataFrame, updates: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Overwrite matching rows with the non-key columns of ``updates``, including null values.

    ``updates`` must have at most one row per key. The column order and types of ``df`` are preserved.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    update_cols = [name for name in updates.columns if name not in keys]
    joined = lookup(
        df, updates.select(*keys, F.struct(*update_cols).alias("_change")), keys
    )

    def update_column(name: str, data_type: str) -> Column:
        new_value = F.col("_change")[name].cast(data_type)
        return (
            F.when(F.col("_change").isNotNull(), new_value)
            .otherwise(F.col(name))
            .alias(name)
        )

    return joined.select(
        [
            update_column(name, data_type) if name in update_cols else name
            for name, data_type in df.dtypes
        ]
    )


def with_cumulative_totals(
    df: DataFrame, amounts: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add per-key cumulative sums of the value columns in ``amounts``, up to and including each row's ``date_col``.

    A sum over no values is null. Uses one running total over each key's dates instead of a range join on
    ``amounts[date_col] <= df[date_col]``, which would pair every row with every amount for the same key.
    """
    value_cols = [name for name in amounts.columns if name not in (*keys, date_col)]
    daily_totals = amounts.groupBy(*keys, date_col).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    requested_dates = (
        df.select(*keys, date_col).distinct().withColumn("_asked", F.lit(True))
    )
    timeline = union_by_name(
        [daily_totals.withColumn("_asked", F.lit(False)), requested_dates]
    ).dropna(subset=[*keys, date_col])
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = timeline.withColumns(
        {name: F.sum(name).over(running_window) for name in value_cols}
    )
    return lookup(df, running_totals.where("_asked").drop("_asked"), [*keys, date_col])
