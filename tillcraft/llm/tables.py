"""Corpus tables, and temporary storage for intermediate tables too large to keep until the application ends."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillcraft.sources.files import FileSystemClient
from tillcraft.sources.parts import read_parts, write_part
from tillcraft.sources.scratch import get_shared_folder

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}

# Delete shuffle files when a query ends rather than at a later garbage collection, so a multi-pass job only needs disk
# space for its largest pass. Small Arrow batches keep long texts from inflating off-heap memory.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000b",
}
# The original config of each overridden session, stored once per running job as a reference count.
_saved_confs: dict[SparkSession, list[dict[str, str]]] = {}
_conf_lock = Lock()


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table listed in ``COLUMNS`` from ``<source>/<name>.parquet``."""
    return spark.read.parquet(f"{source}/{name}.parquet").select(*COLUMNS[name])


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame in the cluster's shared folder until the context exits.

    Within the context, the session is configured to reduce disk and memory usage, which does not affect results. Jobs
    may overlap in any order: the original config is restored when the last one ends.
    """
    with _low_footprint_conf(spark), FileSystemClient(spark).temporary_folder(
        get_shared_folder(spark)
    ) as folder:
        yield lambda df: read_parts(spark, [write_part(df, f"{folder}/{uuid4().hex}")])


@contextmanager
def _low_footprint_conf(spark: SparkSession) -> Iterator[None]:
    with _conf_lock:
        conf_stack = _saved_confs.setdefault(spark, [])
        conf_stack.append(
            conf_stack[0] if conf_stack else _swap_conf(spark, _LOW_FOOTPRINT_CONF)
        )
    try:
        yield
    finally:
        with _conf_lock:
            original_conf = conf_stack.pop()
            if not conf_stack:
                del _saved_confs[spark]
                _swap_conf(spark, original_conf)


def _swap_conf(spark: SparkSession, conf: dict[str, str]) -> dict[str, str]:
    previous_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    return previous_conf
