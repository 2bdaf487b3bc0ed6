"""Detect state transitions of orders and return lines that were overridden by a later change in the order system."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.errors import Refused
from tillcraft.sources.moves import TRANSITION_LOGS
from tillcraft.sources.scratch import materialize_with_count
from tillcraft.sources.workspace import Step
from tillcraft.sources.world import Source, World


def list_transition_conflicts(
    spark: SparkSession, source: Source, *, table: str = "sales_order"
) -> DataFrame:
    """Return all overridden transitions of a target's orders or return lines, including those not yet logged by a run.

    Each row has the key, run ID and timestamp, plus three values per tracked column: ``seen`` (the order system's value
    at the time), ``set`` (the value the transition wrote) and ``found`` (the order system's later value, which takes
    precedence).
    """
    world = World.open(spark, source)
    transition_log = TRANSITION_LOGS[table]
    if transition_log.table not in world:
        raise Refused(f"no decision has moved a row of {table} in {world.location}")
    return _flatten_conflicts(
        transition_log.overruled(world.unmoved(table), world[transition_log.table]),
        table,
    ).drop("move_no")


def record_conflicts(step: Step, table: str, now: datetime) -> None:
    """Append a table's new conflicts to its conflict log and resolve them in favor of the order system.

    A conflict is resolved with a no-op transition. This prevents the overridden transition from applying again if the
    source row ever reverts to the values that transition was based on.
    """
    world = step.world
    transition_log = TRANSITION_LOGS[table]
    if transition_log.table not in world:
        return
    conflicts = transition_log.overruled(
        world.unmoved(table), world[transition_log.table]
    )
    if transition_log.conflicts in world:
        conflicts = conflicts.join(
            world[transition_log.conflicts],
            [transition_log.key, "move_no"],
            "left_anti",
        )
    conflicts, count = materialize_with_count(conflicts)
    if count:
        step.append(
            transition_log.conflicts,
            _flatten_conflicts(conflicts, table).withColumn("noticed_at", F.lit(now)),
        )
        noop_transitions = conflicts.where("is_last").select(
            transition_log.key, "found.*", F.col("found").alias("seen")
        )
        step.supersede(
            transition_log.table,
            noop_transitions.withColumn("as_of", F.lit(now)),
            "move_no",
        )


def _flatten_conflicts(conflicts: DataFrame, table: str) -> DataFrame:
    transition_log = TRANSITION_LOGS[table]
    value_cols = [
        F.col(struct_name)[column].alias(f"{struct_name}_{column.partition('_')[2]}")
        for struct_name in ("seen", "set", "found")
        for column in transition_log.columns
    ]
    return conflicts.select(
        transition_log.key, "move_no", "run_id", "as_of", *value_cols
    )
