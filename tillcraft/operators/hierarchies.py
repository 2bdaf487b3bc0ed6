"""Hierarchical rollup of measures with an exact distinct count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.operators.joins import lookup
from tillcraft.operators.ordering import MAX_BROADCAST_GROUPS
from tillcraft.sources.background import BackgroundJobs
from tillcraft.sources.scratch import materialize, materialize_with_count


def rollup_with_distinct(
    df: DataFrame,
    members: DataFrame,
    measures: Mapping[str, Column],
    count_col: str,
    skewed_groups: DataFrame,
) -> DataFrame:
    """Return each hierarchy node with its ``depth``, summed ``measures`` and distinct group count as ``count_col``.

    ``members`` has a key column followed by the labels along the member's path. ``df`` is inner-joined on that key, so
    unmatched rows are dropped. Labels are joined after aggregating by member, so the fact rows carry only numbers.

    A rollup with ``count(DISTINCT)`` shuffles each row once per level. Instead, this sorts each group's rows by node
    and counts the group at its first row in each node, which takes one shuffle and makes the count additive. Groups in
    ``skewed_groups``, from ``ordering.large_groups``, fall back to a regular distinct count; the result is exact
    whichever groups are listed. The columns of ``skewed_groups`` form the group key, and rows with a null in any of
    them belong to no group.
    """
    group_keys, (member_key, *path_cols) = skewed_groups.columns, members.columns
    node_ids_future = BackgroundJobs(df.sparkSession).start(
        lambda: materialize(assign_node_ids(members))
    )
    skewed_groups, n_skewed = materialize_with_count(
        skewed_groups.withColumn("_large", F.struct(*group_keys))
    )
    with_node_ids = lookup(df, node_ids_future.result(), member_key, "inner")
    level_cols = node_ids_future.result().columns[1:]
    flagged = lookup(
        with_node_ids,
        (
            F.broadcast(skewed_groups)
            if n_skewed <= MAX_BROADCAST_GROUPS
            else skewed_groups
        ),
        group_keys,
    )

    is_small_group = F.isnull("_large") & ~F.array_contains(
        F.array(*map(F.isnull, group_keys)), True
    )
    group_window = Window.partitionBy(
        *group_keys, F.when(~is_small_group, F.col(member_key))
    ).orderBy(*level_cols)
    first_row_flags = [F.lag(level_cols[0]).over(group_window).isNull()]
    first_row_flags += [
        ~F.lag(level).over(group_window).eqNullSafe(F.col(level))
        for level in level_cols
    ]
    flag_cols = {f"_enters_{depth}": flag for depth, flag in enumerate(first_row_flags)}
    leaf_totals = (
        flagged.withColumns(flag_cols)
        .groupBy(member_key, "_large")
        .agg(
            *[F.sum(value).alias(name) for name, value in measures.items()],
            *[
                F.count_if(is_small_group & F.col(name)).alias(name)
                for name in flag_cols
            ],
        )
    )
    node_totals = (
        lookup(leaf_totals, members, member_key, "inner")
        .rollup(*path_cols)
        .agg(
            (len(path_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            *[F.sum(name).alias(name) for name in measures],
            F.count_distinct("_large").alias(count_col),
            F.array(*map(F.sum, flag_cols)).alias("_sorted"),
        )
    )
    return node_totals.withColumn(
        count_col, F.col(count_col) + F.col("_sorted")[F.col("depth")]
    ).drop("_sorted")


def assign_node_ids(members: DataFrame) -> DataFrame:
    """Return each member's key and its node id at every level. A node's id is the minimum member key under it."""
    member_key, *path_cols = members.columns
    path_prefixes = F.array(
        *[F.array(*path_cols[: level + 1]) for level in range(len(path_cols))]
    )
    member_nodes = members.select(
        member_key, F.posexplode(path_prefixes).alias("_level", "_node")
    )
    member_nodes = lookup(
        member_nodes,
        member_nodes.groupBy("_node").agg(F.min(member_key).alias("_number")),
        "_node",
    )
    node_ids = [
        F.max(F.when(F.col("_level") == level, F.col("_number")))
        for level in range(len(path_cols))
    ]
    return member_nodes.groupBy(member_key).agg(
        *[node_id.alias(f"_node_{level}") for level, node_id in enumerate(node_ids)]
    )
