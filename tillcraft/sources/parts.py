"""Tables stored as lists of immutable Parquet folders. Every change writes a new folder instead of overwriting."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators.stacking import union_by_name

# A table's folders are named as Hive-style partitions of this column, so one scan can read several partitioned parts.
WRITE_ID = "write"


@dataclass(frozen=True)
class Part:
    """One folder or file of a table, with the schema it was written with."""

    path: str
    schema: str
    rows: int | None = None
    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int | None = None

    @property
    def bucket_keys(self) -> list[str]:
        """The columns used for bucketing and for sorting within each bucket."""
        return self.bucket_by.split(", ")

    @property
    def is_published(self) -> bool:
        """Whether a step wrote this part, making it immutable. External source files can change at any time."""
        return self.rows is not None


@dataclass(frozen=True)
class BucketedTable:
    """Data to write as a bucketed, sorted Spark table, which can be joined on ``keys`` without a shuffle.

    Each task writes one file per bucket it has data for, so ``rows`` should be partitioned to match the buckets. Each
    bucket is read by a single task, so rows with hot keys belong in ``overflow``, which is stored as unbucketed files.
    """

    rows: DataFrame
    keys: Sequence[str]
    buckets: int
    overflow: DataFrame | None = None

    def write(self, path: str) -> list[Part]:
        """Write the table to a folder that must not exist yet, and any overflow to a sibling folder."""
        observation = Observation()
        writer = self.rows.observe(observation, F.count("*").alias("rows")).write
        with _temporary_table_name(self.rows.sparkSession) as table_name:
            writer.bucketBy(self.buckets, *self.keys).sortBy(*self.keys).saveAsTable(
                table_name, "parquet", path=path
            )
        part = Part(
            path,
            get_schema_ddl(self.rows),
            observation.get["rows"],
            None,
            ", ".join(self.keys),
            self.buckets,
        )
        return (
            [part]
            if self.overflow is None
            else [part, write_part(self.overflow, f"{path}-overflow")]
        )


def write_part(frame: DataFrame, path: str, partition_by: str | None = None) -> Part:
    """Write a DataFrame to a folder that must not exist yet, counting its rows during the write."""
    observation = Observation()
    writer = frame.observe(observation, F.count("*").alias("rows")).write
    writer.parquet(path, partitionBy=partition_by)
    return Part(path, get_schema_ddl(frame), observation.get["rows"], partition_by)


def read_parts(spark: SparkSession, parts: Sequence[Part], **options: str) -> DataFrame:
    """Read parts as one DataFrame, using a single scan for unbucketed parts that share a schema and layout."""
    paths_by_layout = defaultdict(list)
    scans = [_read_bucketed(spark, part) for part in parts if part.buckets]
    for part in (part for part in parts if not part.buckets):
        base_path = part.path.rsplit("/", 1)[0] if part.partition_by else None
        paths_by_layout[part.schema, base_path].append(part.path)
    for (schema, base_path), paths in paths_by_layout.items():
        reader = spark.read.schema(schema).options(**options)
        if base_path:
            scans.append(
                reader.option("basePath", base_path).parquet(*paths).drop(WRITE_ID)
            )
        else:
            scans.append(reader.parquet(*paths))
    return union_by_name(scans)


def get_schema_ddl(frame: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string. Passing it to a reader avoids a schema inference job."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in frame.dtypes)


def _read_bucketed(spark: SparkSession, part: Part) -> DataFrame:
    bucket_clause = f"CLUSTERED BY ({part.bucket_by}) SORTED BY ({part.bucket_by}) INTO {part.buckets} BUCKETS"
    escaped_path = part.path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({part.schema}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"tillcraft_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
