"""Stock levels and warehouse outages. Inventory snapshots are semi-additive: use the latest one and never sum them
across time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.functions.dates import period_contains
from tillcraft.functions.numbers import holds
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import union_by_name
from tillcraft.sources.world import World

PAIR = ("inv_item_sk", "inv_warehouse_sk")

# Maintained by the stock stream. The entry of the same name in World.marks records its source inventory paths.
POSITION_TABLE = "stock_position"


def latest_snapshots(inventory: DataFrame) -> DataFrame:
    """Return the latest snapshot for each item and warehouse, even if its quantity is null."""
    return inventory.groupBy(*PAIR).agg(
        F.max("inv_date_sk").alias("inv_date_sk"),
        F.max_by("inv_quantity_on_hand", "inv_date_sk").alias("inv_quantity_on_hand"),
    )


def inventory_paths(world: World) -> list[str] | None:
    """Return the inventory table's storage paths, or ``None`` if it was supplied as a DataFrame."""
    return (
        None
        if "inventory" in world.frames
        else [part.path for part in world.parts["inventory"]]
    )


def resolve_stock_table(world: World) -> str:
    """Return the current stock table's name: the position table if streamed from this inventory, else ``inventory``."""
    use_position_table = POSITION_TABLE in world and world.marks.get(
        POSITION_TABLE
    ) == inventory_paths(world)
    return POSITION_TABLE if use_position_table else "inventory"


def with_stock(
    df: DataFrame, world: World, item_col: str, warehouse_col: str, output_col: str
) -> DataFrame:
    """Add current stock per item and warehouse as ``output_col``; null if the snapshot or its quantity is missing."""
    stock = latest_snapshots(world[resolve_stock_table(world)]).drop("inv_date_sk")
    return lookup(
        df, stock.toDF(item_col, warehouse_col, output_col), [item_col, warehouse_col]
    )


def with_stock_history(
    df: DataFrame, world: World, item_col: str, warehouse_col: str, date_col: str
) -> DataFrame:
    """Add ``on_hand`` (latest snapshot) and ``on_hand_then`` (latest on or before ``date_col``) in one pass and one join.

    Only distinct lookup dates are unioned with the snapshots, which bounds each item and warehouse's window partition.
    """
    snapshots = world.dated("inventory", "left").select(
        *PAIR, "d_date", "inv_date_sk", "inv_quantity_on_hand"
    )
    timeline = union_by_name(
        [
            snapshots,
            df.select(item_col, warehouse_col, date_col)
            .distinct()
            .toDF(*PAIR, "d_date"),
        ]
    )
    window = Window.partitionBy(*PAIR).orderBy(
        F.asc_nulls_last("d_date"), F.asc_nulls_last("inv_date_sk")
    )
    latest_quantity = F.max_by("inv_quantity_on_hand", "inv_date_sk")
    stock_columns = {
        "on_hand": latest_quantity.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        "on_hand_then": latest_quantity.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    }
    stock_by_date = (
        timeline.withColumns(stock_columns)
        .where("inv_date_sk IS NULL")
        .select(*PAIR, "d_date", *stock_columns)
    )
    return lookup(
        df,
        stock_by_date.toDF(item_col, warehouse_col, date_col, *stock_columns),
        [item_col, warehouse_col, date_col],
    )


def with_outages(df: DataFrame, world: World, warehouse_col: str) -> DataFrame:
    """Add ``outages``, an array of the warehouse's outage periods; null if it has none."""
    outage_periods = (
        world["master_data"]
        .where(F.col("kind") == "outage")
        .groupBy(F.col("parent_sk").alias(warehouse_col))
        .agg(F.collect_list(F.struct("valid_from", "valid_to")).alias("outages"))
    )
    return df.join(
        world.broadcast_if_small(outage_periods, "master_data"), warehouse_col, "left"
    )


def in_outage(as_of: Column) -> Column:
    """Check whether ``as_of`` falls within any of the row's ``outages``."""
    return holds(
        F.exists(
            "outages",
            lambda outage: period_contains(
                outage["valid_from"], outage["valid_to"], as_of
            ),
        )
    )
