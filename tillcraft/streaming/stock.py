"""Maintain the latest stock position so that decisions avoid scanning the full snapshot history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions.numbers import zero_if_null
from tillcraft.plans.model.stock import (
    PAIR,
    POSITION_TABLE,
    inventory_paths,
    latest_snapshots,
    resolve_stock_table,
)
from tillcraft.sources.workspace import Step, Workspace
from tillcraft.sources.world import Source, Target
from tillcraft.streaming.runner import TriggerConfig, run_stream


def stream_stock_position(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert incoming snapshots into ``stock_position`` and return the latest per item and warehouse.

    The snapshot with the latest date is kept, so late and replayed snapshots have no effect. Jobs that use this target
    as their source read stock from the position table. Snapshots from a CSV folder are merged with the inventory table.

    Each batch appends only the item-warehouse pairs it contains. Superseded rows are compacted away whenever the table
    doubles in size, so the amortized cost per snapshot is constant.
    """
    workspace = Workspace(spark, source, target)
    source_paths = inventory_paths(workspace.world)

    def upsert(step: Step, batch_df: DataFrame) -> None:
        world = step.world
        if resolve_stock_table(world) != POSITION_TABLE:
            initial_snapshots = (
                batch_df.unionByName(world["inventory"])
                if pace.csv_folder
                else batch_df
            )
            step.replace(POSITION_TABLE, latest_snapshots(initial_snapshots))
            step.mark(**{POSITION_TABLE: source_paths})
            return
        step.append(POSITION_TABLE, latest_snapshots(batch_df))
        compacted_part, *appended_parts = step.world.parts[POSITION_TABLE]
        if sum(part.rows for part in appended_parts) >= compacted_part.rows:
            step.replace(POSITION_TABLE, latest_snapshots(step.world[POSITION_TABLE]))

    run_stream(workspace, "stock", "inventory", upsert, pace)
    return latest_snapshots(workspace.world[POSITION_TABLE]).select(
        *PAIR,
        F.col("inv_date_sk").alias("date_sk"),
        zero_if_null("inv_quantity_on_hand").alias("on_hand")
    )
