"""Bucket tables by their lookup keys so that the cost of an event batch scales with its size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators.stacking import empty_dataframe, union_by_name
from tillcraft.plans.documents.invoices import INVOICE_REGISTER_TABLE
from tillcraft.plans.ledger.entries import (
    OBLIGATION_CHANGES_TABLE,
    REPLIES_TABLE,
    has_replies_table,
    list_verdict_tables,
)
from tillcraft.plans.ledger.tasks import (
    CARE_CASE,
    CONFIRMATION,
    SUBJECT_KEY,
    TASKS_TABLE,
)
from tillcraft.plans.model.stock import resolve_stock_table
from tillcraft.sources.keyed import (
    BUCKET_COLUMN,
    TARGET_BUCKET_BYTES,
    KeyedCopy,
    refresh_keyed_copy,
    get_keyed_copy_name,
)
from tillcraft.sources.moves import TRANSITION_LOGS
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

LOOKUP_KEYS = {
    "sales_order": ("so_order_number", "so_customer_sk"),
    "sales_line": ("sl_order_number", "sl_customer_sk"),
    "return_request_line": ("rl_line_id", "rl_request_number", "rl_customer_sk"),
    "customer_dim": ("c_customer_sk",),
    "item_dim": ("i_item_sk",),
    "run_ledger": ("subject",),
    OBLIGATION_CHANGES_TABLE: ("subject",),
    INVOICE_REGISTER_TABLE: ("customer_sk",),
    TASKS_TABLE: (SUBJECT_KEY,),
    **{log.table: (log.key,) for log in TRANSITION_LOGS.values()},
}


def lay_out_by_key(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    bucket_bytes: int = TARGET_BUCKET_BYTES,
) -> DataFrame:
    """Write a bucketed copy per lookup key of each table that decisions read.

    Streams and keyed runs with the same target then read only the buckets for their keys, plus files added or changed
    since the last refresh. The copies do not affect verdicts. Rerun this periodically: it adds those files to each
    copy that is more than ``bucket_bytes`` behind, and rebuilds stale copies.
    Returns one row per copy with its row count, number of non-empty buckets and largest bucket's row count.
    """
    workspace = Workspace(spark, source, target)
    refresh_layout(workspace, bucket_bytes)
    world = workspace.world
    keyed_copies = [
        world[get_keyed_copy_name(table, key)].select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key"), BUCKET_COLUMN
        )
        for table, key in list_lookup_keys(world)
    ]
    buckets = union_by_name(
        [
            empty_dataframe(
                spark, f"table_name string, key string, {BUCKET_COLUMN} int"
            ),
            *keyed_copies,
        ]
    )
    return (
        buckets.groupBy(buckets.columns)
        .count()
        .groupBy("table_name", "key")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("buckets"),
            F.max("count").alias("largest_bucket"),
        )
    )


def refresh_layout(
    workspace: Workspace, bucket_bytes: int = TARGET_BUCKET_BYTES
) -> None:
    """Refresh and publish any keyed copies that are missing or out of date. See :func:`lay_out_by_key`."""
    world, to_refresh = workspace.world, []
    for table, key in list_lookup_keys(world):
        keyed_copy = KeyedCopy.find(world, table, key)
        if keyed_copy is None or keyed_copy.recent_bytes > bucket_bytes:
            to_refresh.append((table, key))
    if to_refresh:
        step = workspace.step("lay_out_by_key", bucket_bytes=bucket_bytes)
        for table, key in to_refresh:
            refresh_keyed_copy(step, world, table, key, bucket_bytes)
        step.publish()


def list_lookup_keys(world: World) -> list[tuple[str, str]]:
    """Return a ``(table, key)`` pair for each lookup key of each stored table, including stream event histories."""
    event_tables = [table for table in world.parts if table.endswith("events")]
    table_keys = {
        **LOOKUP_KEYS,
        resolve_stock_table(world): ("inv_item_sk",),
        REPLIES_TABLE: (
            (CONFIRMATION.reply_key, CARE_CASE.reply_key)
            if has_replies_table(world)
            else ()
        ),
        **dict.fromkeys(list_verdict_tables(world), ("subject",)),
        **{
            table: ("event_key",)
            for table in event_tables
            if "event_key" in world[table].columns
        },
    }
    return [
        (table, key)
        for table in table_keys
        if table in world.parts and table not in world.frames
        for key in table_keys[table]
    ]
