"""Row numbering and running aggregates without a window over an entire table or group.

Rows are range-partitioned into ordered blocks, so a skewed group is spread over many blocks. Each block is processed
independently and then adjusted by the carry-over from the other blocks. Range boundaries come from sampling, so the
blocks are first materialized to shared storage; otherwise, losing an executor could move a row to another block.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.functions.hashing import bucket
from tillcraft.functions.numbers import integer_array
from tillcraft.sources.scratch import materialize, materialize_with_count

SortOrder = Sequence[Column | str]

# A group is large if its row count in a 1-in-1,000 sample reaches the threshold, i.e. about 10,000 rows or more.
SAMPLE_ONE_IN = 1000
LARGE_GROUP_SAMPLE_THRESHOLD = 10
# Maximum number of large groups whose keys are broadcast.
MAX_BROADCAST_GROUPS = 100_000

# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID in the rest.
_ROW_BITS = 33
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add a consecutive bigint row number beginning at ``start``. ``order_by`` should have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    block_id = F.shiftright("_place", _ROW_BITS).cast("int")
    block_sizes = dict(
        indexed_df.groupBy(block_id).count().collect()
    )  # one row per shuffle partition
    block_offsets = accumulate(
        (block_sizes.get(index, 0) for index in range(max(block_sizes, default=0))),
        initial=start,
    )
    index_in_block = F.col("_place").bitwiseAND(2**_ROW_BITS - 1)
    return indexed_df.withColumn(
        output_col, integer_array(block_offsets)[block_id] + index_in_block
    ).drop("_place")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    *,
    sums: Mapping[str, Column] | None = None,
    minimums: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``minimums`` per group, up to and including the current row. Nulls are ignored.

    ``totals`` are sums over the whole group and require no extra shuffle.
    """
    # Output column -> (input expression, aggregate function, merge function for partial results, window frame end).
    agg_specs = {
        **{
            name: (value, F.sum, _null_safe_add, Window.currentRow)
            for name, value in (sums or {}).items()
        },
        **{
            name: (value, F.min, F.least, Window.currentRow)
            for name, value in (minimums or {}).items()
        },
        **{
            name: (value, F.sum, _null_safe_add, _LAST)
            for name, value in (totals or {}).items()
        },
    }
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    block_aggs = []
    carry_exprs = []
    local_aggs = {}
    merged_aggs = {}
    for name, (value, agg_fn, merge_fn, frame_end) in agg_specs.items():
        carry_expr = agg_fn(name).over(cross_block_window.rowsBetween(_FIRST, -1))
        if frame_end == _LAST:
            later_blocks_window = (
                Window.partitionBy(*keys)
                .orderBy(F.desc("_block"))
                .rowsBetween(_FIRST, -1)
            )
            carry_expr = merge_fn(carry_expr, agg_fn(name).over(later_blocks_window))
        block_aggs.append(agg_fn(value).alias(name))
        carry_exprs.append(carry_expr.alias(name))
        local_aggs[name] = agg_fn(value).over(
            block_window.rowsBetween(_FIRST, frame_end)
        )
        merged_aggs[name] = merge_fn(F.col(name), F.col("_carry")[name])

    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    join_key = F.struct("_block", *keys)
    partials = blocks.groupBy(*keys, "_block").agg(*block_aggs)
    partials = partials.select(
        join_key.alias("_piece"),
        F.struct(*carry_exprs).alias("_carry"),
        F.count("*").over(Window.partitionBy(*keys)).alias("_pieces"),
    )
    # Only a block's first and last groups can span other blocks, so at most two rows per block are broadcast.
    carry_df = F.broadcast(partials.where("_pieces > 1").drop("_pieces"))
    joined = blocks.withColumns(local_aggs).join(
        carry_df, join_key == F.col("_piece"), "left"
    )
    return joined.withColumns(merged_aggs).drop("_block", "_piece", "_carry")


def large_groups(df: DataFrame, keys: Sequence[str], row_key: str) -> DataFrame:
    """Return the keys of large groups, estimated from a sample. ``row_key`` identifies a row within its group."""
    sample = df.where(bucket(SAMPLE_ONE_IN, "large_groups", *keys, row_key) == 0)
    return (
        sample.groupBy(*keys)
        .count()
        .where(F.col("count") >= LARGE_GROUP_SAMPLE_THRESHOLD)
        .select(*keys)
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    large_groups_df: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group.

    If nearly all groups are small, pass the result of :func:`large_groups` so that only those are split into blocks.
    """
    large_groups_df, num_large_groups = (
        (None, None)
        if large_groups_df is None
        else materialize_with_count(large_groups_df)
    )
    if large_groups_df is None or num_large_groups > MAX_BROADCAST_GROUPS:
        return with_running_aggregates(df, keys, order_by, sums={output_col: F.lit(1)})

    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    if not num_large_groups:
        return df.withColumn(output_col, row_number)
    unskewed_df, skewed_df = (
        df.join(F.broadcast(large_groups_df), list(keys), how)
        for how in ("left_anti", "left_semi")
    )
    return unskewed_df.withColumn(output_col, row_number).unionByName(
        with_group_row_number(skewed_df, keys, order_by, output_col)
    )


def take_until_target(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    amount_col: str,
    target: Column,
) -> DataFrame:
    """Return each group's rows up to and including the one where the running sum of ``amount_col`` reaches ``target``.

    Adds ``position``, ``running_value`` and ``group_value`` (the group total), which ``target`` may reference.
    """
    amount = F.col(amount_col)
    sums = {"position": F.lit(1), "running_value": amount}
    running_totals = with_running_aggregates(
        df, keys, order_by, sums=sums, totals={"group_value": amount}
    )
    return running_totals.where(F.col("running_value") - amount < target)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)
