"""Update the latest stock snapshots, keeping a journal so the changes can be rolled back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import CheckFailed
from tillcraft.functions.hashing import bucket
from tillcraft.functions.numbers import zero_if_null
from tillcraft.operators.joins import lookup, apply_updates
from tillcraft.operators.stacking import union_by_name
from tillcraft.plans.model.stock import PAIR, latest_snapshots
from tillcraft.plans.model.terms import is_pending
from tillcraft.plans.quality.fingerprints import fingerprints
from tillcraft.sources.schemas import STOCK_KEY
from tillcraft.sources.scratch import materialize_with_count
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

QUANTITY_COLUMN = "inv_quantity_on_hand"
JOURNAL_TABLE = "stock_journal"
JOURNAL_SCHEMA = "inv_date_sk bigint, inv_item_sk bigint, inv_warehouse_sk bigint, inserted boolean, old_quantity int"
ORIGINAL_FINGERPRINT_MARKER = "stock_before_journal"
MIN_SLACK, MAX_SLACK = 10, 99

_COLUMN_ALIASES = {
    "inv_item_sk": "item_sk",
    "inv_warehouse_sk": "warehouse_sk",
    "inv_date_sk": "date_sk",
}


def top_up_stock(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Top up each item-warehouse pair whose latest stock cannot cover its largest open order line.

    Stock is set to that line's quantity plus a deterministic slack per pair. Returns the snapshots this run upserted.
    """
    workspace = Workspace(spark, source, target)
    slack = (bucket(MAX_SLACK - MIN_SLACK + 1, "slack", *PAIR) + MIN_SLACK).cast("int")
    updates = get_open_demand(workspace.world).withColumn(
        "new_quantity", F.col("need") + slack
    )
    changes = set_stock(
        workspace, updates, only_if=zero_if_null("old_quantity") < F.col("need")
    )
    changes = changes.select(
        *PAIR, "inv_date_sk", "inserted", "old_quantity", "need", "new_quantity"
    )
    return changes.withColumnsRenamed(_COLUMN_ALIASES)


def get_open_demand(world: World) -> DataFrame:
    """Return the maximum line quantity (``need``) per item and warehouse across placed or held orders."""
    pending = (
        world["sales_order"]
        .where(is_pending())
        .select(F.col("so_order_number").alias("sl_order_number"))
    )
    lines = lookup(world["sales_line"], pending, "sl_order_number", "left_semi")
    return (
        lines.groupBy("sl_item_sk", "sl_warehouse_sk")
        .agg(F.max("sl_quantity"))
        .toDF(*PAIR, "need")
    )


def set_stock(
    workspace: Workspace, updates: DataFrame, only_if: Column | None = None
) -> DataFrame:
    """Upsert ``new_quantity`` into each given item-warehouse pair's latest snapshot. Inserts use the table's max date.

    ``only_if`` filters updates to existing snapshots, e.g. by ``old_quantity``. The journal keeps each snapshot's
    original value across repeated updates. Returns the changes; if there are none, nothing is written.
    """
    world = workspace.world
    inventory = world["inventory"]
    joined = updates.join(
        latest_snapshots(inventory).withColumnRenamed(QUANTITY_COLUMN, "old_quantity"),
        list(PAIR),
        "left",
    )
    max_date_sk = inventory.agg(F.max("inv_date_sk")).scalar()
    changes = joined.withColumns(
        {
            "inserted": F.col("inv_date_sk").isNull(),
            "inv_date_sk": F.coalesce("inv_date_sk", max_date_sk),
        }
    )
    changes, count = materialize_with_count(
        changes if only_if is None else changes.where(F.col("inserted") | only_if)
    )
    if not count:
        return changes

    step = workspace.step("set_stock")
    new_values = (*STOCK_KEY, F.col("new_quantity").cast("int").alias(QUANTITY_COLUMN))
    updated = apply_updates(
        inventory, changes.where("NOT inserted").select(*new_values), STOCK_KEY
    )
    step.replace(
        "inventory", updated.unionByName(changes.where("inserted").select(*new_values))
    )
    journal_entries = changes.select(*STOCK_KEY, "inserted", "old_quantity")
    if _has_journal(world):
        step.append(
            JOURNAL_TABLE,
            journal_entries.join(world[JOURNAL_TABLE], list(STOCK_KEY), "left_anti"),
        )
    else:
        step.replace(JOURNAL_TABLE, journal_entries)
        step.replace(
            ORIGINAL_FINGERPRINT_MARKER, fingerprints({"inventory": inventory})
        )
    step.publish(changed_rows=count)
    return changes


def undo_stock(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Restore the journaled quantities, delete the inserted snapshots and truncate the journal.

    The result is published only if its fingerprint matches that of the inventory before the first change. Returns
    each journaled snapshot with the action taken and its current quantity.
    """
    workspace = Workspace(spark, source, target)
    world = workspace.world
    join_keys = list(STOCK_KEY)
    journal = (
        world[JOURNAL_TABLE]
        if JOURNAL_TABLE in world
        else spark.createDataFrame([], JOURNAL_SCHEMA)
    )
    if _has_journal(world):
        step = workspace.step("undo_stock")
        restored = F.when(F.col("inserted").isNull(), F.col(QUANTITY_COLUMN)).otherwise(
            F.col("old_quantity")
        )
        preexisting = (
            world["inventory"]
            .join(journal, join_keys, "left")
            .where("inserted IS NOT TRUE")
        )
        step.replace(
            "inventory",
            preexisting.withColumn(QUANTITY_COLUMN, restored).select(
                world["inventory"].columns
            ),
        )
        step.replace(JOURNAL_TABLE, journal.limit(0))
        fingerprint_df = union_by_name(
            [
                fingerprints({"inventory": step.world["inventory"]}),
                world[ORIGINAL_FINGERPRINT_MARKER],
            ]
        )
        restored_fingerprint, original_fingerprint = fingerprint_df.collect()
        if restored_fingerprint != original_fingerprint:
            raise CheckFailed(
                "the inventory was also changed outside the journal, so undoing it would not restore it"
            )
        step.publish()

    action = F.when(F.col("inserted"), "deleted").otherwise("restored")
    report = journal.join(workspace.world["inventory"], join_keys, "left")
    report = report.select(
        *PAIR,
        "inv_date_sk",
        action.alias("action"),
        F.col(QUANTITY_COLUMN).alias("quantity")
    )
    return report.withColumnsRenamed(_COLUMN_ALIASES)


def _has_journal(world: World) -> bool:
    return any(part.rows for part in world.parts.get(JOURNAL_TABLE, []))
