"""Referential integrity checks: foreign key definitions and orphan detection."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import CheckFailed
from tillcraft.functions.numbers import zero_if_null
from tillcraft.operators.stacking import union_by_name
from tillcraft.sources.world import Source, World

# Target input rows per task in the parent key join, so that task count rather than task size grows with the data.
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ParentKey:
    """The key referenced by a foreign key. ``kind`` filters the master data to one dimension.

    Set ``repeats`` for keys with many duplicates to deduplicate them before the shuffle. This does not affect results.
    """

    table: str
    columns: tuple[str, ...]
    kind: str | None = None
    repeats: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key, named after ``column``. For a composite key, ``columns`` lists the key columns in order."""

    table: str
    column: str
    parent: ParentKey
    columns: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


ITEM_PARENT = ParentKey("item_dim", ("i_item_sk",))
CUSTOMER_PARENT = ParentKey("customer_dim", ("c_customer_sk",))
DATE_PARENT = ParentKey("date_dim", ("d_date_sk",))
ORDER = ParentKey("sales_order", ("so_order_number",))
SALE_PARENT = ParentKey("sales_fact", ("order_number", "item_sk", "channel"))

FOREIGN_KEYS = (
    ForeignKey("sales_fact", "item_sk", ITEM_PARENT),
    ForeignKey("sales_fact", "customer_sk", CUSTOMER_PARENT),
    ForeignKey("sales_fact", "sold_date_sk", DATE_PARENT),
    ForeignKey("sales_fact", "store_sk", ParentKey("master_data", ("sk",), "store")),
    ForeignKey(
        "sales_fact", "warehouse_sk", ParentKey("master_data", ("sk",), "warehouse")
    ),
    ForeignKey("returns_fact", "item_sk", ITEM_PARENT),
    ForeignKey("returns_fact", "customer_sk", CUSTOMER_PARENT),
    ForeignKey("returns_fact", "returned_date_sk", DATE_PARENT),
    ForeignKey(
        "returns_fact", "reason_sk", ParentKey("master_data", ("sk",), "reason")
    ),
    ForeignKey("returns_fact", "order_number", SALE_PARENT, SALE_PARENT.columns),
    ForeignKey("inventory", "inv_item_sk", ITEM_PARENT),
    ForeignKey("sales_order", "so_customer_sk", CUSTOMER_PARENT),
    ForeignKey("sales_line", "sl_order_number", ORDER),
    ForeignKey("sales_line", "sl_item_sk", ITEM_PARENT),
    ForeignKey("return_request_line", "rr_order_number", ORDER),
    ForeignKey("return_request_line", "rl_item_sk", ITEM_PARENT),
    ForeignKey("return_request_line", "rl_requested_variant_sk", ITEM_PARENT),
)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphan rows and distinct orphan keys for each foreign key of the fact and document tables."""
    return count_orphans(World.open(spark, source), FOREIGN_KEYS)


def count_orphans(world: World, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return one row of counts per foreign key, even if it has no orphans. Null keys pass and are not counted as checked.

    Foreign keys of the same data type share one scan per table and one join over their distinct values.
    """
    keys_by_type = defaultdict(list)
    for key_index, key in enumerate(foreign_keys):
        parent_types = dict(world[key.parent.table].dtypes)
        keys_by_type[
            tuple(parent_types[column] for column in key.parent.columns)
        ].append((key_index, key))
    count_dfs = [_orphan_counts_by_value(world, keys) for keys in keys_by_type.values()]

    key_indices = world.spark.range(len(foreign_keys), numPartitions=1).select(
        F.col("id").cast("int").alias("number")
    )
    return (
        union_by_name([key_indices, *count_dfs])
        .groupBy(
            F.lit([key.name for key in foreign_keys])[F.col("number")].alias(
                "foreign_key"
            )
        )
        .agg(
            zero_if_null(F.sum("checked")).alias("checked_rows"),
            zero_if_null(F.sum("orphaned")).alias("orphan_rows"),
            F.count("orphaned").alias("orphan_keys"),
        )
    )


def require_no_orphans(world: World, foreign_keys: Sequence[ForeignKey]) -> None:
    """Raise ``CheckFailed`` if any of the foreign keys has orphans."""
    if (
        violations := count_orphans(world, foreign_keys)
        .where("orphan_rows > 0")
        .collect()
    ):
        raise CheckFailed(
            "orphans in "
            + ", ".join(f"{row.foreign_key} ({row.orphan_rows})" for row in violations)
        )


def _orphan_counts_by_value(
    world: World, keys: list[tuple[int, ForeignKey]]
) -> DataFrame:
    """Return ``checked`` and ``orphaned`` row counts per key value, for foreign keys of the same data type."""
    parents = list(dict.fromkeys(key.parent for _, key in keys))
    key_columns = [f"part_{index}" for index in range(len(parents[0].columns))]

    def tag_key_columns(parent: ParentKey, columns: Sequence[str]) -> list[Column]:
        return [
            F.lit(parents.index(parent)).alias("parent"),
            *[F.col(name).alias(alias) for name, alias in zip(columns, key_columns)],
        ]

    structs_by_table = defaultdict(list)
    for key_index, key in keys:
        tagged_columns = tag_key_columns(key.parent, key.columns or [key.column])
        structs_by_table[key.table].append(
            F.struct(F.lit(key_index).alias("number"), *tagged_columns)
        )
    child_keys = union_by_name(
        world[table].select(F.inline(F.array(*structs)))
        for table, structs in structs_by_table.items()
    )
    parent_keys = union_by_name(
        _select_parent_keys(world, parent).select(
            tag_key_columns(parent, parent.columns)
        )
        for parent in parents
    )
    child_counts = child_keys.dropna().groupBy("number", "parent", *key_columns).count()

    tables = {*structs_by_table, *(parent.table for parent in parents)}
    num_rows = union_by_name(world.unmoved(table).select() for table in tables).count()
    num_partitions = max(
        ceil(num_rows / ROWS_PER_TASK), world.spark.sparkContext.defaultParallelism
    )
    # With a single parent the tag is constant, so Spark would drop it from the join keys and reshuffle both sides.
    join_keys = [*key_columns, "parent"] if len(parents) > 1 else key_columns
    # Force a sort-merge join: keys compress so well that millions of them can fall below the broadcast threshold.
    parent_lookup = (
        parent_keys.repartition(num_partitions, *join_keys)
        .withColumn("found", F.lit(True))
        .hint("merge")
    )
    # Avoid an anti join: Spark would push it below the aggregation, sending all rows of a skewed key to one task.
    orphans = (
        child_counts.repartition(num_partitions, *join_keys)
        .join(parent_lookup, join_keys, "left")
        .where("found IS NULL")
    )
    return union_by_name(
        [
            child_counts.selectExpr("number", "count AS checked"),
            orphans.selectExpr("number", "count AS orphaned"),
        ]
    )


def _select_parent_keys(world: World, parent: ParentKey) -> DataFrame:
    df = world[parent.table]
    keys = (
        df if parent.kind is None else df.where(F.col("kind") == parent.kind)
    ).select(*parent.columns)
    return keys.distinct() if parent.repeats else keys
