"""Helpers for unioning DataFrames and labeling rows by source or condition."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so unions and joins with it are optimized away."""
    return (
        spark.range(0)
        .select(F.from_json(F.lit("{}"), schema).alias("row"))
        .select("row.*")
        .where(F.lit(False))
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_by_name`, with a leading ``label_col`` column that names each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def summarize_frames(
    label_col: str, dfs: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Return one row per DataFrame, even if empty, with its name, ``row_count`` and null-ignoring ``aggregates``.

    All DataFrames are scanned in one stage, which is far cheaper to schedule than a separate aggregation for each.
    """
    spark = next(iter(dfs.values())).sparkSession
    labels = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(dfs))).alias(label_col)
    )
    labeled_rows = union_with_label(label_col, dfs).withColumn("_row", F.lit(True))
    return (
        union_by_name([labels, labeled_rows])
        .groupBy(label_col)
        .agg(F.count("_row").alias("row_count"), *aggregates)
    )


def explode_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Explode the names of the true conditions into one row each. Rows with no true condition are dropped."""
    return F.explode(
        F.array_compact(
            F.array(
                *[F.when(condition, name) for name, condition in conditions.items()]
            )
        )
    )


def first_true_condition(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition. Null conditions are treated as false."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()],
        F.lit(otherwise)
    )
