"""Compact the current state of an existing target into a new target."""

from pyspark.sql import DataFrame, SparkSession

from tillcraft.errors import CheckFailed, Refused
from tillcraft.operators.stacking import summarize_frames
from tillcraft.sources.keyed import BUCKET_COLUMN, manifest_name
from tillcraft.sources.parts import BucketedTable, Part, read_parts
from tillcraft.sources.schemas import PERIOD_COLUMN
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World


def carry_over(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Copy the state of the existing target ``source`` to a new target, in one step with one folder per table.

    Each batch adds a log record and table folders, so a target becomes slow to open after thousands of batches.
    The new target has the same source, tables, clocks and record of completed batch runs, so jobs can resume there
    unchanged. A streaming job rereads its feed and skips the events it has already processed.

    Exports and keyed layouts are not copied, and the old target is not modified. Returns each table's row count.
    """
    location = World.open(spark, source).location
    old_workspace = Workspace(spark, location, location)
    if not old_workspace.written:
        raise Refused(f"{location} is no target to which a table was published")
    new_workspace = Workspace(spark, old_workspace.origin, target)
    parts = old_workspace.world.parts
    keyed_layouts = {
        table
        for table in old_workspace.written
        if parts[table][0].partition_by == BUCKET_COLUMN
    }
    tables = sorted(
        old_workspace.written - keyed_layouts - set(map(manifest_name, keyed_layouts))
    )
    if step := new_workspace.once(
        "carry_over", old=old_workspace.root, steps=len(old_workspace.steps)
    ):
        if new_workspace.steps:
            raise Refused(f"{new_workspace.root} is in use already")
        expected_counts = {}
        for table in tables:
            inherited_parts = old_workspace.origin.parts.get(table, [])
            extends_origin = parts[table][: len(inherited_parts)] == inherited_parts
            parts_to_copy = (
                parts[table][len(inherited_parts) :] if extends_origin else parts[table]
            )
            (step.append if extends_origin and inherited_parts else step.replace)(
                table, *_compact_parts(spark, parts_to_copy)
            )
            expected_counts[table] = sum(part.rows for part in parts_to_copy)
        if mismatches := {
            table: count
            for table, count in expected_counts.items()
            if step.rows(table) != count
        }:
            raise CheckFailed(
                f"the old target no longer holds the rows that it has logged: {mismatches}"
            )
        step.mark(
            **{
                name: value
                for name, value in old_workspace.world.marks.items()
                if name not in keyed_layouts
            }
        )
        step.succeed(old_workspace)
        step.publish()
    return summarize_frames(
        "table_name",
        {table: new_workspace.world.unmoved(table).select() for table in tables},
    )


def _compact_parts(
    spark: SparkSession, parts: list[Part]
) -> tuple[DataFrame | BucketedTable, str | None]:
    """Return the data and partition column for compacting ``parts``, preserving bucketing or shared partitioning."""
    first_part = parts[0]
    partition_columns = {part.partition_by for part in parts}
    if first_part.buckets:
        overflow = read_parts(spark, parts[1:]) if parts[1:] else None
        return (
            BucketedTable(
                read_parts(spark, [first_part]),
                first_part.bucket_keys,
                first_part.buckets,
                overflow,
            ),
            None,
        )
    if partition_columns == {first_part.partition_by} != {None}:
        return (
            read_parts(spark, parts).hint("rebalance", first_part.partition_by),
            first_part.partition_by,
        )
    return read_parts(spark, parts).drop(PERIOD_COLUMN).hint("rebalance"), None
