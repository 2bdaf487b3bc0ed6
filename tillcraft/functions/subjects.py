"""The ledger names what an entry is about by a key text such as ``{"line_id":7}``, compared exactly."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_subject_key(fields: Mapping[str, str]) -> Column:
    """Build a JSON subject key from a mapping of field names to column names."""
    return F.to_json(
        F.struct(*[F.col(column).alias(field) for field, column in fields.items()])
    )


def subject_key(field: str, subject: Column | str = "subject") -> Column:
    """Extract the integer from a single-field key; null unless it is in the exact :func:`build_subject_key` format."""
    return F.regexp_extract(
        subject, rf'^\{{"{field}":(0|-?[1-9][0-9]*)\}}\z', 1
    ).try_cast("bigint")
