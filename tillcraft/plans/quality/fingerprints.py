"""Table fingerprints for cheap change detection, independent of row order and file layout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tillcraft.errors import Refused
from tillcraft.operators.stacking import summarize_frames
from tillcraft.sources.schemas import SCHEMAS
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import Source, Target, World

BASELINE_TABLE = "fingerprint_baseline"

_LOSSLESS_JSON_OPTIONS = (
    "map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


def fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``table_name``, ``row_count`` and ``fingerprint``, a digest of the sum of its row hashes.

    Summing avoids sorting or shuffling the rows, and unlike with XOR, duplicate rows do not cancel out.
    """
    hashes = {
        name: df.selectExpr(f"{_row_hash(df)} AS row_hash")
        for name, df in tables.items()
    }
    # Sum the hashes in four 16-bit chunks so that 10**14 rows do not overflow a bigint.
    chunk_sums = [
        F.sum(F.shiftright("row_hash", shift).bitwiseAND(0xFFFF)).cast("string")
        for shift in range(0, 64, 16)
    ]
    return summarize_frames(
        "table_name", hashes, F.md5(F.concat_ws(",", *chunk_sums)).alias("fingerprint")
    )


def record_fingerprints(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    tables: Sequence[str] = tuple(SCHEMAS),
) -> DataFrame:
    """Publish the row counts and fingerprints of ``tables`` as the baseline for drift detection."""
    workspace = Workspace(spark, source, target)
    step = workspace.step("fingerprints", tables=tables)
    step.replace(
        BASELINE_TABLE, fingerprints({name: workspace.world[name] for name in tables})
    )
    step.publish()
    return workspace.world[BASELINE_TABLE]


def detect_drift(spark: SparkSession, source: Source, *, baseline: str) -> DataFrame:
    """Compare the source tables with the baseline that :func:`record_fingerprints` published in directory ``baseline``."""
    world = World.open(spark, source)
    baseline_world = World.open(spark, baseline)
    if BASELINE_TABLE not in baseline_world:
        raise Refused(f"{baseline} holds no fingerprints")
    tables = [row.table_name for row in baseline_world[BASELINE_TABLE].collect()]
    return with_drift_flag(
        fingerprints({name: world[name] for name in tables}),
        baseline_world[BASELINE_TABLE],
    )


def with_drift_flag(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``drifted``: true if a table's row count or fingerprint differs from its baseline, or it has no baseline."""
    signature = F.struct("row_count", "fingerprint")
    joined = current.join(
        baseline.select("table_name", signature.alias("expected")), "table_name", "left"
    )
    return joined.withColumn("drifted", ~signature.eqNullSafe(F.col("expected"))).drop(
        "expected"
    )


def _row_hash(df: DataFrame) -> str:
    """Build a SQL expression that hashes all columns of a row.

    Spark's hash skips nulls, so (1, null) and (null, 1) would collide. Adding null flags and serializing nested
    columns to JSON prevents this.
    """
    hash_inputs = []
    for field in df.schema:
        column = f"`{field.name}`"
        is_atomic = isinstance(field.dataType, AtomicType)
        hash_inputs += [
            f"isnull({column})",
            column if is_atomic else f"to_json({column}, {_LOSSLESS_JSON_OPTIONS})",
        ]
    return f"xxhash64({', '.join(hash_inputs)})"
