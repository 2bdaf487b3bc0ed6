"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

An LZ compressor splits a text into phrases, each the shortest string not yet in its dictionary. Texts that compress
well together have similar dictionaries, so the Jaccard similarity of their phrase sets behaves like a compression
distance, needs no tokenization and works in any script. It is estimated from a bottom-k sketch of the phrase hashes.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.arrays import run_starts
from tillcraft.llm.columns import let

SIGNATURE_SIZE = 128


def fingerprint_documents(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add a ``signature`` of each full text, for :func:`estimate_jaccard`, and its string form, ``fingerprint``.

    Rows are processed independently without a shuffle, so duplicate rows are kept, IDs are ignored and empty input
    returns no rows. Identical texts have identical fingerprints; null or empty text has an empty one. Other columns
    are preserved unless an output column has the same name.
    """
    with_signature = docs.withColumn("signature", phrase_signature(F.col("text"), size))
    return with_signature.withColumn(
        "fingerprint", format_fingerprint(F.col("signature"))
    )


def lz78_phrases(text: str) -> set[str]:
    """Return the phrase dictionary built by an LZ78 parse of the text's code points."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def phrase_signature(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest distinct 31-bit hashes of a text's phrases, in ascending order."""

    def get_smallest_hashes(value: str) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, lz78_phrases(value))),
            np.uint64,
        )
        sorted_hashes = np.sort((hashes >> np.uint64(33)).astype(np.int32))
        return sorted_hashes[run_starts(sorted_hashes)[:size]]

    @F.arrow_udf("array<int>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_smallest_hashes(value.as_py() or "") for value in texts],
            pa.list_(pa.int32()),
        )

    return compute_signatures(text.cast("string"))


def format_fingerprint(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0")), ""
        )
    )


def estimate_jaccard(
    signature: Column, other: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets, from 0 to 1. Two empty texts have similarity 1.

    The estimate is the fraction of the union's ``size`` smallest hashes present in both signatures. It is exact when
    the union has at most ``size`` hashes.
    """

    def compute_overlap_ratio(sample: Column) -> Column:
        intersection_size = F.size(
            F.array_intersect(sample, F.array_intersect(signature, other))
        )
        return F.when(F.size(sample) == 0, 1.0).otherwise(
            intersection_size / F.size(sample)
        )

    return let(
        F.slice(F.sort_array(F.array_union(signature, other)), 1, size),
        compute_overlap_ratio,
    )
