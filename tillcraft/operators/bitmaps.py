"""Mergeable bitmaps for exact distinct counts of integers.

A set is stored as rows, each with a bucket of 64 consecutive integers (``block``) and a 64-bit mask of those present
(``bits``). Sets are merged with ``bit_or`` per bucket, a code-generated hash aggregate with 8 bytes of state.
Spark's ``bitmap_construct_agg`` uses 4 KB per group, which is too much for small groups such as one customer's orders.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_bucket(value: Column | str) -> Column:
    """Return the bucket of a bigint. The bucket must remain a grouping key for as long as bitmaps are being merged."""
    return F.shiftright(value, 6)


def bitmap_bit_mask(value: Column | str) -> Column:
    """Return a 64-bit mask with only the bit for ``value`` set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(value, F.lit(64)).cast("int")
    )


def bitmap_cardinality(bits: Column | str) -> Column:
    """Return an aggregate expression that counts the values in a bitmap, given one row per bucket."""
    return F.coalesce(F.sum(F.bit_count(bits)), F.lit(0))
