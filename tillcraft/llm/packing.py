"""Pack tokenized documents into training sequences by bounded-space best fit (Csirik and Johnson, 1991).

Each partition streams its documents through a fixed number of open windows (bins). Each piece goes into the window
with the tightest fit. If none fits and the open window limit is reached, the fullest window is emitted. Only leftovers,
the underfilled windows still open at the end, are shuffled: those of several partitions are repacked together, longest
piece first.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count, pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcraft.llm.arrays import split_batches
from tillcraft.llm.columns import text_or_empty
from tillcraft.llm.tokens import Encoder, Tokenization
from tillcraft.sources.scratch import materialize

# Number of partitions whose leftovers are merged by one task.
MERGED_PARTITIONS = 16

_SLICE_BYTES = 4 << 20
# A sequence id stores its partition id above this many low bits; the highest of the low bits flags merged sequences.
_SEQUENCE_BITS = 33
_PIECES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64()),
        "ids": pa.binary(),
        **dict.fromkeys(("sequence_id", "offset"), pa.int64()),
        "leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A chunk of ``length`` consecutive token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` token ids and the remainder."""
        tail = self._replace(
            start=self.start + length,
            length=self.length - length,
            ids=self.ids[4 * length :],
        )
        return self._replace(length=length, ids=self.ids[: 4 * length]), tail


def pack_documents(
    docs: DataFrame,
    tokenization: Tokenization,
    capacity: int = 4096,
    open_windows: int = 128,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` (little-endian uint32),
    ``sequence_id`` (unique per sequence, not consecutive) and ``offset`` (contiguous from 0). A document is split only
    if it is longer than a sequence, or if a sequence's padding fraction would otherwise exceed ``max_padding``. Only
    the last sequence of each merge group may exceed that limit. Packing follows the input order. Packed pieces are
    materialized to shared storage before leftovers are merged, so executor loss cannot drop or duplicate a piece.

    A null or empty text produces only the end-of-document token. Document ids are passed through and may be null, and
    duplicate rows are each packed. Ties between windows go to the oldest. Empty input returns no rows, and other
    columns are ignored.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding not negative"
        )
    tokenizer_definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenization.path).read_text(encoding="utf-8")
    )
    max_pad_tokens = int(max_padding * capacity)
    schema = from_arrow_schema(_PIECES_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_best_fit(
            _tokenize_and_chunk(batches, tokenizer_definition, tokenization, capacity),
            capacity,
            open_windows,
            max_pad_tokens,
        )
        return _to_record_batches(
            windows, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )

    def repack_group(leftovers: pa.Table) -> pa.Table:
        return _merge_leftovers(leftovers, capacity, max_pad_tokens)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    packed = materialize(texts.mapInArrow(pack_partition, schema))
    merge_group_id = F.floor(
        F.shiftright("sequence_id", _SEQUENCE_BITS) / MERGED_PARTITIONS
    )
    merged = (
        packed.where("leftover")
        .withColumn("merger", merge_group_id)
        .groupBy("merger")
        .applyInArrow(repack_group, schema)
    )
    return packed.where("NOT leftover").union(merged).drop("leftover")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence: ``sequence_id``, its unpadded ``ids`` and the ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int, max_pad_tokens: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Pack pieces by best fit, yielding ``(pieces, is_leftover)`` for each window as it is closed.

    A window that would be evicted with more than ``max_pad_tokens`` of free space is first filled with the head of the
    current piece. Windows that still exceed that limit at the end of the input are flagged as leftovers.
    """
    windows, window_ids = (
        [],
        count(),
    )  # (free space, id, pieces) per open window, fullest first, then oldest
    for piece in pieces:
        if len(windows) == open_windows and windows[-1][0] < piece.length < capacity:
            free_space, _, fullest = windows.pop(0)
            if free_space > max_pad_tokens:
                head, piece = piece.split(free_space)
                fullest.append(head)
            yield fullest, False
        best_index = bisect_left(windows, (piece.length,))
        free_space, window_id, contents = (
            windows.pop(best_index)
            if best_index < len(windows)
            else (capacity, next(window_ids), [])
        )
        contents.append(piece)
        if free_space == piece.length:
            yield contents, False
        else:
            insort(windows, (free_space - piece.length, window_id, contents))
    for free_space, _, contents in windows:
        yield contents, free_space > max_pad_tokens


def _merge_leftovers(
    leftovers: pa.Table, capacity: int, max_pad_tokens: int
) -> pa.Table:
    """Repack by best-fit decreasing with no open window limit, then pack still-underfilled windows sequentially."""
    sorted_leftovers = leftovers.sort_by(
        [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
    )
    pieces = [
        Piece(**row) for row in sorted_leftovers.select(Piece._fields).to_pylist()
    ]
    windows = list(pack_best_fit(pieces, capacity, len(pieces), max_pad_tokens))
    repacked = pack_best_fit(
        [
            piece
            for contents, is_leftover in windows
            if is_leftover
            for piece in contents
        ],
        capacity,
        1,
        max_pad_tokens,
    )
    first_id = (2 * leftovers["merger"][0].as_py() + 1) << (_SEQUENCE_BITS - 1)
    filled = [
        (contents, is_leftover) for contents, is_leftover in windows if not is_leftover
    ]
    return pa.Table.from_batches(
        _to_record_batches(chain(filled, repacked), first_id), _PIECES_SCHEMA
    )


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch],
    tokenizer_definition: Broadcast,
    tokenization: Tokenization,
    capacity: int,
) -> Iterator[Piece]:
    encoder = None
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        encoder = encoder or Encoder(tokenizer_definition.value, tokenization)
        token_ids, offsets = encoder.documents(batch["text"])
        for doc_id, (doc_start, doc_end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            for start in range(doc_start, doc_end, capacity):
                chunk = token_ids[start : min(start + capacity, doc_end)]
                yield Piece(
                    doc_id,
                    start - doc_start,
                    len(chunk),
                    doc_end - doc_start,
                    chunk.tobytes(),
                )


def _to_record_batches(
    windows: Iterable[tuple[list[Piece], bool]], first_id: int
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(enumerate(windows, first_id), 256):
        rows = []
        for sequence_id, (pieces, is_leftover) in window_batch:
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence_id, offset, is_leftover))
                offset += piece.length
        yield pa.record_batch([list(column) for column in zip(*rows)], _PIECES_SCHEMA)
