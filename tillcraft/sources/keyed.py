"""Table copies partitioned by a lookup key, so that looking up a few keys reads only a few files.

A keyed copy is hash-partitioned into enough buckets to keep each near a target size, and is sorted by the key within
each bucket. Rows carry the ID of their source file, and a manifest table lists those files. On read, rows from deleted
or rewritten files are filtered out, and files missing from the manifest are unioned with the copy. Lookups therefore
stay correct without a rebuild, and a changed file adds only the cost of scanning that file.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from tillcraft.functions.hashing import bucket, stable_id
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import empty_dataframe, union_by_name
from tillcraft.sources.files import FileSystemClient
from tillcraft.sources.manifests import (
    MAX_BROADCAST_FILES,
    MODIFIED,
    PATH,
    SIZE,
    list_files,
)
from tillcraft.sources.parts import Part, read_parts
from tillcraft.sources.schemas import PERIOD_COLUMN
from tillcraft.sources.scratch import materialize_with_count
from tillcraft.sources.workspace import Step
from tillcraft.sources.world import World

BUCKET_COLUMN = "key_bucket"
TARGET_BUCKET_BYTES = 32 << 20
# Bucket IDs to read are collected on the driver. At this cap buckets grow, and reads rely more on sort-based skipping.
MAX_BUCKETS = 1 << 16
# Added and removed file IDs are also collected. Above this limit, lookups scan the table until the copy is rebuilt.
MAX_CHANGED_FILES = 10_000
# Each incremental append adds a file to open per bucket, so the copy is rebuilt after this many.
MAX_INCREMENTAL_APPENDS = 8

_FILE_ID_COLUMN = "source_file"
_MANIFEST_SCHEMA = f"{_FILE_ID_COLUMN} bigint, {SIZE} bigint"


@dataclass(frozen=True)
class KeyedCopy:
    """A table's ``rows`` partitioned into ``buckets``, plus scans of the ``recent`` files not yet in the copy.

    ``new_files`` holds the manifest entries for recent external source files, excluding files published by a step.
    """

    rows: DataFrame
    buckets: int
    recent: Sequence[DataFrame]
    recent_bytes: int
    new_files: Sequence[tuple[int, int]]

    @classmethod
    def find(cls, world: World, table: str, key: str) -> "KeyedCopy | None":
        """Return a table's keyed copy, or None if it is missing, the table was replaced or too many files changed."""
        copy_name = get_keyed_copy_name(table, key)
        spark = world.spark
        if table in world.frames or manifest_name(copy_name) not in world.parts:
            return None
        layout = world.marks[copy_name]
        parts = world.parts[table]
        copied_parts = parts[: layout["parts"]]
        appended_parts = parts[layout["parts"] :]
        if _identity(copied_parts) != layout["identity"]:
            return None
        source_parts = [part for part in copied_parts if not part.is_published]
        changes = (
            _get_changed_files(world, source_parts, manifest_name(copy_name))
            if source_parts
            else []
        )
        if len(changes) > MAX_CHANGED_FILES:
            return None

        copy_df = world[copy_name]
        recent_dfs = [read_parts(spark, appended_parts)] if appended_parts else []
        if removed_ids := [file_id for file_id, _, is_new in changes if not is_new]:
            copy_df = copy_df.where(
                F.isnull(_FILE_ID_COLUMN) | ~_file_id_filter(removed_ids)
            )
        if new_files := [
            (file_id, size) for file_id, size, is_new in changes if is_new
        ]:
            recent_dfs.append(
                _read_with_file_ids(world, source_parts).where(
                    _file_id_filter(file_id for file_id, _ in new_files)
                )
            )
        recent_bytes = sum(size for _, size in new_files) + sum(
            FileSystemClient(spark).size(part.path) for part in appended_parts
        )
        return cls(copy_df, layout["buckets"], recent_dfs, recent_bytes, new_files)

    def bucket_of(self, key: Column) -> Column:
        """Return the bucket ID for a value, which must have the same type as the key column."""
        return bucket(self.buckets, BUCKET_COLUMN, key)

    def read(self, buckets: Sequence[int]) -> DataFrame:
        """Read the rows in the given buckets, plus all recent rows not yet in the copy."""
        return union_by_name(
            [self.rows.where(F.col(BUCKET_COLUMN).isin(list(buckets))), *self.recent]
        ).drop(BUCKET_COLUMN, PERIOD_COLUMN, _FILE_ID_COLUMN)


def get_keyed_copy_name(table: str, key: str) -> str:
    """Return the name of a table's keyed copy, which is also the key of its build metadata in ``marks``."""
    return f"{table}_by_{key}"


def manifest_name(copy: str) -> str:
    """Return the name of the manifest table that lists a copy's source files."""
    return f"{copy}_files"


def build_keyed_copy(
    step: Step,
    world: World,
    table: str,
    key: str,
    bucket_bytes: int = TARGET_BUCKET_BYTES,
) -> None:
    """Write a full keyed copy of a stored table as part of ``step``, dropping rows with a null ``key``."""
    spark = world.spark
    parts = world.parts[table]
    copy_name = get_keyed_copy_name(table, key)
    published_parts = [part for part in parts if part.is_published]
    manifest_df = empty_dataframe(spark, _MANIFEST_SCHEMA)
    scans = [read_parts(spark, published_parts)] if published_parts else []
    total_bytes = sum(
        FileSystemClient(spark).size(part.path) for part in published_parts
    )
    if source_parts := [part for part in parts if not part.is_published]:
        observation = Observation()
        manifest_df, file_count = materialize_with_count(
            _list_source_files(world, source_parts).observe(
                observation, F.sum(SIZE).alias("bytes")
            )
        )
        # Exclude files added or modified after this listing, because readers will scan them separately.
        listed_files_df = (
            F.broadcast(manifest_df)
            if file_count <= MAX_BROADCAST_FILES
            else manifest_df
        )
        scans.append(
            lookup(
                _read_with_file_ids(world, source_parts),
                listed_files_df,
                _FILE_ID_COLUMN,
                "left_semi",
            )
        )
        total_bytes += observation.get["bytes"] or 0

    buckets = min(max(ceil(total_bytes / bucket_bytes), 1), MAX_BUCKETS)
    step.replace(
        copy_name,
        _partition_by_bucket(world, table, scans, key, buckets),
        BUCKET_COLUMN,
    )
    step.replace(manifest_name(copy_name), manifest_df)
    step.mark(
        **{
            copy_name: {
                "buckets": buckets,
                "parts": len(parts),
                "identity": _identity(parts),
                "room": total_bytes,
            }
        }
    )


def refresh_keyed_copy(
    step: Step,
    world: World,
    table: str,
    key: str,
    bucket_bytes: int = TARGET_BUCKET_BYTES,
) -> None:
    """Incrementally append a table's recent rows to its keyed copy, without rewriting existing data.

    Falls back to a full rebuild if there is no usable copy, the copy would have more than doubled in size since it was
    built, or the append limit has been reached.
    """
    copy_name = get_keyed_copy_name(table, key)
    parts = world.parts[table]
    copy = KeyedCopy.find(world, table, key)
    if (
        copy is None
        or copy.recent_bytes > world.marks[copy_name]["room"]
        or len(world.parts[copy_name]) > MAX_INCREMENTAL_APPENDS
    ):
        build_keyed_copy(step, world, table, key, bucket_bytes)
    elif copy.recent:
        step.append(
            copy_name,
            _partition_by_bucket(world, table, copy.recent, key, copy.buckets),
            BUCKET_COLUMN,
        )
        if copy.new_files:
            step.append(
                manifest_name(copy_name),
                world.spark.createDataFrame(copy.new_files, _MANIFEST_SCHEMA).coalesce(
                    1
                ),
            )
        remaining_bytes = world.marks[copy_name]["room"] - copy.recent_bytes
        step.mark(
            **{
                copy_name: {
                    "buckets": copy.buckets,
                    "parts": len(parts),
                    "identity": _identity(parts),
                    "room": remaining_bytes,
                }
            }
        )


def _partition_by_bucket(
    world: World, table: str, scans: Sequence[DataFrame], key: str, buckets: int
) -> DataFrame:
    columns = [*world.unmoved(table).columns, _FILE_ID_COLUMN]
    df = (
        union_by_name(
            [*scans, empty_dataframe(world.spark, f"{_FILE_ID_COLUMN} bigint")]
        )
        .select(columns)
        .dropna(subset=key)
    )
    df = df.withColumn(BUCKET_COLUMN, bucket(buckets, BUCKET_COLUMN, key).cast("int"))
    # Rebalancing spreads the bucket of a hot key over several tasks and files.
    return df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(BUCKET_COLUMN, key)


def _get_changed_files(
    world: World, source_parts: Sequence[Part], manifest_table: str
) -> list[Row]:
    """Return (ID, size, is_new) for up to ``MAX_CHANGED_FILES + 1`` files added or removed relative to the manifest."""

    def diff_against_manifest() -> list[Row]:
        listings = {
            True: _list_source_files(world, source_parts),
            False: world[manifest_table],
        }
        files = union_by_name(
            df.withColumn("is_new", F.lit(is_new)) for is_new, df in listings.items()
        ).groupBy(_FILE_ID_COLUMN, SIZE)
        files = files.agg(
            F.bool_and("is_new").alias("is_new"), F.bool_or("is_new").alias("is_there")
        )
        return (
            files.where("is_new OR NOT is_there")
            .drop("is_there")
            .coalesce(1)
            .take(MAX_CHANGED_FILES + 1)
        )

    return world.until_refreshed(
        tuple(world.parts[manifest_table]), diff_against_manifest
    )


def _list_source_files(world: World, source_parts: Sequence[Part]) -> DataFrame:
    files_df = list_files(world.spark, [part.path for part in source_parts])
    return files_df.select(
        F.xxhash64(PATH, SIZE, MODIFIED).alias(_FILE_ID_COLUMN), SIZE
    )


def _read_with_file_ids(world: World, source_parts: Sequence[Part]) -> DataFrame:
    """Read source rows with a file ID column. Spark applies filters on that column before opening any file."""
    file_id = F.xxhash64(*[F.col("_metadata")[name] for name in (PATH, SIZE, MODIFIED)])
    return union_by_name(
        read_parts(world.spark, [part]).withColumn(_FILE_ID_COLUMN, file_id)
        for part in source_parts
    )


def _file_id_filter(files: Iterable[int]) -> Column:
    return F.expr(
        f"{_FILE_ID_COLUMN} IN ({', '.join(f'{file_id}L' for file_id in files)})"
    )


def _identity(parts: Sequence[Part]) -> int:
    return stable_id([part.path for part in parts])
