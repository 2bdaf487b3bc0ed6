"""Round-trip UTF-8 CSV with headers: null is an empty field, an empty string is ``""`` and whitespace is preserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.sources.parts import Part, get_schema_ddl

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as nullValue. With the default nullValue (the empty string), a quoted empty
# field would also become null.
READ_OPTIONS = {**_DIALECT, "nullValue": "\u0000", "enforceSchema": False}


def write_csv(df: DataFrame, path: str) -> Part:
    """Write CSV files in parallel to a directory that must not exist yet. An empty DataFrame still gets a header."""
    df.write.options(**_DIALECT).csv(path)
    return Part(path, get_schema_ddl(df))


def write_ordered_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> Part:
    """Write CSV files that are globally sorted, nulls last, when read in file name order."""
    return write_csv(
        df.orderBy(*[F.col(name).asc_nulls_last() for name in order_by]), path
    )


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    *,
    unreadable: str | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files or directories recursively with an explicit schema. A mismatched header is an error.

    Malformed rows also fail the read, unless ``unreadable`` names a corrupt record column to hold their raw text.
    Enable ``line_breaks`` for multiline fields only when needed, as it makes files non-splittable.
    """
    reader = spark.read.options(
        **READ_OPTIONS, multiLine=line_breaks, recursiveFileLookup=True
    )
    if unreadable is None:
        return reader.csv(list(paths), schema=schema, mode="FAILFAST")
    return reader.csv(
        list(paths),
        schema=f"{schema}, {unreadable} string",
        columnNameOfCorruptRecord=unreadable,
    )
