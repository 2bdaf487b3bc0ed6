"""Scratch space in the cluster's shared storage, where intermediate results survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillcraft.errors import Refused
from tillcraft.sources.files import FileSystemClient
from tillcraft.sources.parts import WRITE_ID, read_parts, write_part

_application_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local mode can fall back to a temporary folder."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise Refused(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_temp_folder()


def new_temp_output_folder(spark: SparkSession) -> str:
    """Return a unique output path for a job that has no target."""
    return f"{get_shared_folder(spark)}/trial-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, for results that are reused or must not be recomputed.

    Unlike a cached DataFrame, the Parquet copy survives executor loss, allows column pruning and gives the planner
    accurate size statistics. It is deleted when the application ends.
    """
    return materialize_with_count(frame)[0]


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the number of rows written."""
    spark = frame.sparkSession
    part = write_part(frame, f"{_get_scratch_folder(spark)}/{uuid4().hex}")
    return read_parts(spark, [part]), part.rows


def materialize_partitioned(frame: DataFrame, partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but partition by a low-cardinality column to enable partition pruning."""
    spark = frame.sparkSession
    return read_parts(
        spark,
        [
            write_part(
                frame,
                f"{_get_scratch_folder(spark)}/{WRITE_ID}={uuid4()}",
                partition_by,
            )
        ],
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data this thread materializes in the block on exit, so long-running streams do not accumulate files."""
    with FileSystemClient(spark).temporary_folder(get_shared_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


@cache
def _create_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="tillcraft-")).as_uri()


def _get_scratch_folder(spark: SparkSession) -> str:
    if folder := _scoped_folder.get():
        return folder
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = FileSystemClient(spark).folder_until_exit(
            get_shared_folder(spark)
        )
    return _application_folders[app_id]
