"""Incremental file discovery that tracks processed files in a manifest table rather than in a list on the driver."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators.joins import lookup
from tillcraft.sources.scratch import materialize_with_count
from tillcraft.sources.world import World

PATH = "file_path"
SIZE = "file_size"
MODIFIED = "file_modification_time"

# Broadcast the path hashes for up to this many files to avoid shuffling the files' rows.
MAX_BROADCAST_FILES = 2_000_000


def list_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Recursively list the path, size and modification time of the files in ``locations`` without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(locations))
    )
    # Coalesce, because Spark would plan tasks by file size even though no content is read.
    metadata_df = files_df.select(
        [F.col("_metadata")[name].alias(name) for name in (PATH, SIZE, MODIFIED)]
    )
    return metadata_df.coalesce(spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class NewFiles:
    """The ``files`` not yet in a manifest. Append them to the manifest in the same step that publishes their rows."""

    files: DataFrame
    count: int
    oldest_micros: int | None

    @classmethod
    def find(
        cls,
        world: World,
        manifest_table: str,
        listing_df: DataFrame,
        join_keys: Sequence[str] = (PATH,),
    ) -> "NewFiles":
        """Find the files in ``listing_df`` that have no match on ``join_keys`` in ``manifest_table``."""
        if manifest_table in world:
            listing_df = listing_df.join(
                world[manifest_table], list(join_keys), "left_anti"
            ).select(listing_df.columns)
        observation = Observation()
        files_df, file_count = materialize_with_count(
            listing_df.observe(
                observation, F.unix_micros(F.min(MODIFIED)).alias("oldest")
            )
        )
        return cls(files_df, file_count, observation.get["oldest"])

    def rows_in(self, scan_df: DataFrame) -> DataFrame:
        """Filter a file scan to rows from the new files. Files older than the oldest new file are not opened."""
        metadata = F.col("_metadata")
        min_modified_at = F.timestamp_micros(F.lit(self.oldest_micros).cast("bigint"))
        candidates_df = scan_df.where(metadata[MODIFIED] >= min_modified_at).withColumn(
            "_file", F.xxhash64(metadata[PATH])
        )
        path_hashes_df = self.files.select(F.xxhash64(PATH).alias("_file"))
        path_hashes_df = (
            F.broadcast(path_hashes_df)
            if self.count <= MAX_BROADCAST_FILES
            else path_hashes_df
        )
        return lookup(candidates_df, path_hashes_df, "_file", "left_semi").drop("_file")
