"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly on row boundaries into chunks of up to about ``max_bytes`` of ``column``, to bound memory."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 1)
        chunk_ids = offsets[:-1] * -(-offsets[-1] // max_bytes) // max(offsets[-1], 1)
        for start, end in pairwise([*run_starts(chunk_ids), batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened, dictionary-encoded words and each text's word count."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    lengths = np.diff(lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()])
    return (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode(), lengths


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit hashes, several times faster than the general-purpose one.

    Indices are packed into the low bits before a plain sort. A second pass orders hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and their inverse indices, like ``np.unique`` with ``return_inverse``."""
    order = stable_argsort(hashes)
    sorted_hashes = hashes[order]
    inverse = np.zeros(len(hashes), np.int64)
    inverse[order[1:]] = np.cumsum(sorted_hashes[1:] != sorted_hashes[:-1])
    return sorted_hashes[run_starts(sorted_hashes)], inverse


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def extend_hash(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one hashed item to it."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed += item_hashes
    return mixed


def to_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode segments of a numeric array as binary values, avoiding Spark's per-element array conversion."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary_rows(
    rows: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_binary_rows` back into values and offsets."""
    rows = rows.combine_chunks()
    offsets = (
        lengths_to_offsets(pc.binary_length(rows).to_numpy())
        // np.dtype(dtype).itemsize
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(rows)], rows), pa.scalar(b"", rows.type)
    )
    return np.frombuffer(joined[0].as_buffer(), dtype), offsets
