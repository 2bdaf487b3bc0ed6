"""Stream a table in micro-batches and publish each batch exactly once."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillcraft.errors import Refused
from tillcraft.functions.hashing import stable_id
from tillcraft.operators.stacking import union_by_name
from tillcraft.plans.decisions.layout import refresh_layout
from tillcraft.sources.csv_files import READ_OPTIONS
from tillcraft.sources.parts import Part
from tillcraft.sources.schemas import PERIOD_COLUMN, SCHEMAS
from tillcraft.sources.scratch import scratch_scope
from tillcraft.sources.workspace import Step, Workspace


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and input settings for a streaming query.

    ``every`` is a trigger interval such as ``"1 minute"``; if unset, the stream processes available data and stops.
    ``files_per_batch`` limits the size of a micro-batch. ``csv_folder`` is read instead of the source table.
    ``lay_out_every`` is the number of batches between refreshes of the tables' key-based layout. The stream does this
    itself because no other job may write to its target.
    """

    every: str | None = None
    files_per_batch: int | None = None
    csv_folder: str | None = None
    lay_out_every: int | None = None


def run_stream(
    workspace: Workspace,
    stream_name: str,
    table: str,
    batch_handler: Callable[[Step, DataFrame], None],
    trigger_config: TriggerConfig,
) -> None:
    """Call ``batch_handler`` on each micro-batch of a source table, passing the step to write its output to.

    The Spark checkpoint tracks the files in each batch, and the step log tracks which batches were published. A batch
    replayed after a crash is therefore either skipped or reprocessed from the state that preceded it.
    """
    parts = _parts(workspace, table, trigger_config)
    stream_df = union_by_name(
        _read_stream(workspace, part, trigger_config) for part in parts
    )
    # Changed input directories, a reset or a lost checkpoint start a new query, whose batch IDs restart at 0. It
    # rereads every file, and the handlers skip rows they have already ingested.
    checkpoint_path = f"{workspace.root}/_checkpoints/{stream_name}-{stable_id([part.path for part in parts], workspace.resets):x}"
    query_id: Future[str] = Future()

    def publish_once(batch_df: DataFrame, batch_id: int | str) -> None:
        if step := workspace.once(
            f"{stream_name}/{query_id.result()}/{batch_id}", micro_batch=True
        ):
            workspace.refresh()
            if (
                trigger_config.lay_out_every
                and isinstance(batch_id, int)
                and batch_id % trigger_config.lay_out_every == 0
            ):
                refresh_layout(workspace)
            with scratch_scope(workspace.spark):
                batch_handler(step, batch_df)
                step.publish()

    writer = stream_df.writeStream.foreachBatch(publish_once).option(
        "checkpointLocation", checkpoint_path
    )
    query = (
        writer.trigger(processingTime=trigger_config.every)
        if trigger_config.every
        else writer.trigger(availableNow=True)
    ).start()
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not workspace.finished(f"{stream_name}/{query.id}/0"):
        publish_once(workspace.spark.createDataFrame([], stream_df.schema), "empty")


def _parts(
    workspace: Workspace, table: str, trigger_config: TriggerConfig
) -> list[Part]:
    if trigger_config.csv_folder:
        return [
            Part(workspace.files.qualified(trigger_config.csv_folder), SCHEMAS[table])
        ]
    if table in workspace.world.frames:
        raise Refused(f"{table} is a DataFrame, but only files can be read as a stream")
    return workspace.world.parts[table]


def _read_stream(
    workspace: Workspace, part: Part, trigger_config: TriggerConfig
) -> DataFrame:
    reader = workspace.spark.readStream.schema(part.schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    path = (
        f"{part.path[:-1]}[{part.path[-1]}]"
        if workspace.files.is_file(part.path)
        else part.path
    )
    if trigger_config.csv_folder:
        return reader.options(**READ_OPTIONS, multiLine=True).csv(path)
    return reader.parquet(path).drop(PERIOD_COLUMN)
