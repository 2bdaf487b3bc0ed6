"""Compute exact corpus-wide n-gram counts and return them to the documents that contain the n-grams.

Exploding a corpus into one row per n-gram, counting, and joining the counts back shuffles dozens of bytes per word
three times, and the join is as skewed as word frequencies are. Instead, documents are stored in blocks of a few
megabytes. Each block pre-aggregates its own n-grams and sends one request (``parcels``) of hashes to each shard of the
hash space. A shard sums its requests and returns a response (``answers``) to each that holds only the totals, in
request order. N-grams are identified by 64-bit hashes.

Each shard serves one group (team) of blocks. With several groups, counts are combined by tree aggregation: a shard
forwards its partial sums to parent shards, which cover narrower key ranges for a group of groups, and distributes their
responses back down. Regardless of corpus size or key skew, a task therefore holds at most one group's requests, and
requests do not shrink to single keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.arrays import (
    from_binary_rows,
    numbered,
    lengths_to_offsets,
    run_starts,
    split_batches,
    split_words,
    to_binary_rows,
)
from tillcraft.llm.columns import text_or_empty
from tillcraft.operators.stacking import union_by_name

BLOCK_BYTES = 4 << 20
SHARD_KEYS = 1_500_000
# Approximate number of senders per group of shards. One aggregation level handles 64 GB of text; two handle a petabyte.
TEAM_SIZE = 16_384
_ROW_BITS = 33
# Nearly all counts are small, so each is stored in one byte. This sentinel means "read the next value in large_counts".
_COUNT_OVERFLOW = 255
_REQUEST_SCHEMA = (
    "sender bigint, shard bigint, keys binary, counts binary, large_counts binary"
)
_RESPONSE_SCHEMA = "sender bigint, shard bigint, counts binary, large_counts binary, n_keys bigint, total bigint"


@dataclass(frozen=True)
class Block:
    """A block of consecutive documents: their ``tags``, their ``lengths`` in words, and the hashes of all their ``words``.

    ``first_row`` plus a document's index in the block is a row ID that is unique across the corpus.
    """

    first_row: int
    tags: pa.StructArray
    lengths: np.ndarray
    words: np.ndarray


# Returns a block's distinct keys in ascending order and the partial count of each.
BlockCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class BlockedCorpus:
    """A tokenized, ASCII-lowercased copy of ``docs``, stored in blocks with each document's ``tags`` columns.

    The blocks are materialized with ``store`` before counting, so losing an executor cannot change them.
    """

    def __init__(
        self,
        docs: DataFrame,
        tags: Sequence[str],
        store: Callable[[DataFrame], DataFrame],
    ):
        rows = docs.select(F.struct(*tags).alias("tags"), text_or_empty().alias("text"))
        token_schema = (
            "n_tokens bigint, lengths array<bigint>, vocabulary binary, words binary"
        )
        self._store = store
        self._blocks = store(
            rows.mapInArrow(
                _encode_blocks,
                f"block bigint, tags array<{rows.dtypes[0][1]}>, {token_schema}",
            )
        )
        n_blocks, n_tokens = self._blocks.agg(F.count("*"), F.sum("n_tokens")).first()
        self._teams = max(ceil(n_blocks / TEAM_SIZE), 1)
        self._shards = (n_tokens or 0) // (self._teams * SHARD_KEYS) + 1

    def count(self, counter: BlockCounter) -> DataFrame:
        """Aggregate the partial counts of all blocks, for use with :meth:`map`.

        In the result, ``n_keys`` sums to the number of keys with a positive count, and ``total`` to the overall count.
        """
        n_groups, n_shards = self._teams, self._shards

        def generate_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(batch.num_rows):
                    block = _decode_block(batch.slice(index, 1))
                    group_id = (
                        xxhash.xxh3_64_intdigest(block.first_row.to_bytes(8)) % n_groups
                    )
                    yield _build_requests(
                        block.first_row, *counter(block), group_id, n_shards
                    )

        return self._answers(
            self._blocks.mapInArrow(generate_requests, _REQUEST_SCHEMA),
            n_groups,
            n_shards,
        )

    def map(
        self,
        counts: Sequence[DataFrame],
        func: Callable[[Block, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block and, for each of ``counts``, the corpus totals of that block's keys."""
        n_counters = len(counts)

        def process_block(encoded_block: pa.Table, answers: pa.Table) -> pa.Table:
            answers = answers.sort_by("shard")
            totals = [
                _unpack_counts(answers.filter(pc.field("tally") == i))
                for i in range(n_counters)
            ]
            return func(_decode_block(encoded_block), totals)

        responses = [
            df.drop("n_keys", "total").withColumn("tally", F.lit(i))
            for i, df in enumerate(counts)
        ]
        return (
            self._blocks.groupBy("block")
            .cogroup(union_by_name(responses).groupBy("sender"))
            .applyInArrow(process_block, schema)
        )

    def _answers(self, requests: DataFrame, n_groups: int, n_shards: int) -> DataFrame:
        """Return the corpus totals for ``requests``, which come from ``n_groups`` groups with ``n_shards`` shards each."""
        by_shard = requests.groupBy("shard")
        if n_groups == 1:
            return self._store(
                by_shard.applyInArrow(_aggregate_requests, _RESPONSE_SCHEMA)
            )
        n_parent_groups = ceil(n_groups / TEAM_SIZE)
        n_parent_shards = n_shards * ceil(n_groups / n_parent_groups)

        def forward_partial_sums(parcels: pa.Table) -> pa.Table:
            shard = parcels["shard"][0].as_py()
            keys, _, sums = _sum_counts_by_key(parcels)
            return pa.Table.from_batches(
                [
                    _build_requests(
                        shard,
                        keys,
                        sums,
                        shard // n_shards % n_parent_groups,
                        n_parent_shards,
                    )
                ]
            )

        parent_responses = self._answers(
            by_shard.applyInArrow(forward_partial_sums, _REQUEST_SCHEMA),
            n_parent_groups,
            n_parent_shards,
        )
        return self._store(
            by_shard.cogroup(parent_responses.groupBy("sender")).applyInArrow(
                _distribute_totals, _RESPONSE_SCHEMA
            )
        )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_row = TaskContext.get().partitionId() << _ROW_BITS
    for rows in split_batches(batches, "text", BLOCK_BYTES):
        words, lengths = split_words(pc.ascii_lower(rows["text"]))
        distinct_words = words.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        # The high bytes of dictionary indices are mostly zero, so they compress best when stored contiguously.
        byte_planes = words.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
        yield pa.record_batch(
            {
                "block": [first_row],
                "tags": pa.ListArray.from_arrays([0, len(lengths)], rows["tags"]),
                "n_tokens": [len(words) + len(lengths)],
                "lengths": [lengths],
                "vocabulary": [
                    np.fromiter(
                        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
                    ).tobytes()
                ],
                "words": [zstandard.compress(byte_planes.tobytes(), 1)],
            }
        )
        first_row += rows.num_rows


def _decode_block(encoded: pa.Table | pa.RecordBatch) -> Block:
    vocabulary = np.frombuffer(encoded["vocabulary"][0].as_py(), np.uint64)
    byte_planes = np.frombuffer(
        zstandard.decompress(encoded["words"][0].as_py()), np.uint8
    ).reshape(4, -1)
    words = vocabulary[np.column_stack(byte_planes).ravel().view(np.int32)]
    return Block(
        encoded["block"][0].as_py(),
        encoded["tags"][0].values,
        encoded["lengths"][0].values.to_numpy(),
        words,
    )


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, group_id: int, n_shards: int
) -> pa.RecordBatch:
    """Range-partition sorted keys across a group's shards, so responses concatenated in shard order stay in key order."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int64
    )
    starts = run_starts(shard_ids)
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "shard": group_id * n_shards + shard_ids[starts],
            "keys": to_binary_rows(keys, offsets),
            **_pack_counts(counts, offsets),
        }
    )


def _sum_counts_by_key(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, each requested key's index into them, and the summed count per distinct key."""
    keys, key_indices = numbered(from_binary_rows(parcels["keys"], np.uint64)[0])
    return (
        keys,
        key_indices,
        np.bincount(key_indices, _unpack_counts(parcels)).astype(np.int64),
    )


def _aggregate_requests(parcels: pa.Table) -> pa.Table:
    _, key_indices, totals = _sum_counts_by_key(parcels)
    return _build_responses(
        parcels, totals[key_indices], np.count_nonzero(totals), totals.sum()
    )


def _distribute_totals(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    _, key_indices, _ = _sum_counts_by_key(parcels)
    totals = _unpack_counts(answers.sort_by("shard"))
    return _build_responses(
        parcels,
        totals[key_indices],
        pc.sum(answers["n_keys"]).as_py(),
        pc.sum(answers["total"]).as_py(),
    )


def _build_responses(
    parcels: pa.Table, totals: np.ndarray, n_keys: int, total: int
) -> pa.Table:
    offsets = lengths_to_offsets(pc.binary_length(parcels["keys"]).to_numpy() // 8)
    is_first_row = np.arange(parcels.num_rows) == 0
    return pa.table(
        {
            "sender": parcels["sender"],
            "shard": parcels["shard"],
            **_pack_counts(totals, offsets),
            "n_keys": is_first_row * n_keys,
            "total": is_first_row * total,
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW)
    return {
        "counts": to_binary_rows(
            np.minimum(counts, _COUNT_OVERFLOW).astype(np.uint8), offsets
        ),
        "large_counts": to_binary_rows(
            counts[overflow_indices].astype(np.int64),
            overflow_indices.searchsorted(offsets),
        ),
    }


def _unpack_counts(parcels: pa.Table) -> np.ndarray:
    small_counts = from_binary_rows(parcels["counts"], np.uint8)[0]
    counts = small_counts.astype(np.int64)
    counts[small_counts == _COUNT_OVERFLOW] = from_binary_rows(
        parcels["large_counts"], np.int64
    )[0]
    return counts
