"""Detect and cluster near-duplicates with an exact Jaccard self-join on word shingles.

1. Count each shingle's document frequency and prune documents with too many unique shingles to match anything, which
   eliminates most of a corpus. Compute signatures for the rest with :mod:`tillcraft.llm.prefixes`.
2. Collapse documents with identical shingle sets into one node.
3. Pick a leader for each signature, and group signatures with the same leader into a neighbourhood. Every candidate
   pair then shares a neighbourhood, without any pairs being materialized.
4. Verify members against their leader. Those that end up in its connected component are "settled"; the rest are "open".
5. Verify open members against all members that share a signature with them, in tiles of bounded size. Templated texts
   appear in many neighbourhoods, so large overlapping neighbourhoods are merged into pools to compare each pair once.

The cost is therefore linear in the number of near-duplicates of one original. Only members that resemble their leader
but fall outside its component are compared pairwise, and tiling distributes that work across the cluster.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.arrays import (
    extend_hash,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
)
from tillcraft.llm.blocks import Block, BlockedCorpus
from tillcraft.llm.columns import unnest_columns, nest_columns
from tillcraft.llm.components import connected_components
from tillcraft.llm.prefixes import PrefixScheme
from tillcraft.llm.tables import interim_tables
from tillcraft.operators.joins import lookup
from tillcraft.operators.ranking import mode_per_group
from tillcraft.sources.scratch import materialize, materialize_with_count

_PROFILE_SCHEMA = (
    "node bigint, doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, "
    "shared array<bigint>, signatures array<bigint>"
)
# Each set is replicated once per open tile, so a neighbourhood's tile size grows, up to a limit, before more are added.
TARGET_TILES = 8
MAX_TILE_GROWTH = 8
# Values that occur in at least 1 / COMMON_VALUE_DIVISOR of a tile's members are stored in per-member bitsets.
COMMON_VALUE_DIVISOR = 16


class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lower-cased, and shingles are compared by 64-bit hash. A text with fewer
    than ``width`` words is a single shingle. A text that is null or has no words has no shingles and matches nothing.
    Texts are compared in full regardless of length. Every row is a document, so repeated rows count as duplicates, and
    ids may be null or non-unique. Empty input gives empty results, and other columns do not affect matching.

    ``class_limits`` are document frequency thresholds: each one that a shingle exceeds increases the size of its
    signature combinations by one. A task compares two tiles at a time, each of about ``tile_shingles`` shingles or up
    to eight times as many. Neither parameter affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        class_limits: Sequence[int] = (32, 1024),
        tile_shingles: int = 100_000,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._docs = docs
        self._tile_shingles = tile_shingles
        self._scheme = PrefixScheme(
            Fraction(threshold).limit_denominator(1_000_000),
            tuple(sorted(class_limits)),
        )
        self._identity = [
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.xxhash64("text").alias("text_hash"),
        ]
        with interim_tables(docs.sparkSession) as store:
            corpus = BlockedCorpus(
                docs.select(*self._identity, "text"), ["doc_id", "text_hash"], store
            )
            frequencies = corpus.count(partial(_count_shingles, width))
            self._rows = materialize(
                corpus.map(
                    [frequencies],
                    partial(_profile_block, width, self._scheme),
                    _PROFILE_SCHEMA,
                )
            )
        self._linkable = self._rows.where("digest IS NOT NULL")
        # Order documents by id (nulls last), then by text hash.
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
        self._nodes = materialize(
            self._linkable.groupBy("digest").agg(
                F.min("node").alias("node"), F.min(sort_key).alias("first")
            )
        )

    def components(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``n_shingles``, ``copy_of`` and ``component_id``.

        ``copy_of`` is the smallest id among documents with an identical shingle set, and ``component_id`` the smallest
        id in the connected component. Both include the document's own id and are null only if all those ids are null.
        """
        labels = self._component_firsts().select("digest", "first", "component_first")
        singletons = self._rows.where("digest IS NULL").select(
            "doc_id", "n_shingles", "doc_id", "doc_id"
        )
        candidates = lookup(
            self._linkable.select("digest", "doc_id", "n_shingles"), labels, "digest"
        )
        candidates = candidates.select(
            "doc_id", "n_shingles", "first.doc_id", "component_first.doc_id"
        )
        columns = "doc_id", "n_shingles", "copy_of", "component_id"
        return singletons.toDF(*columns).union(candidates.toDF(*columns))

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping the document with the smallest id in each component.

        Ties between rows with the same id and text are broken arbitrarily.
        """
        singletons = self._rows.where("digest IS NULL").select("doc_id", "text_hash")
        canonical = (
            self._component_firsts()
            .where("first = component_first")
            .select("first.doc_id", "first.text_hash")
        )
        doc_key = F.struct("doc_id", "text_hash").alias("identity")
        key_counts = self._rows.groupBy(doc_key).count()
        retained_keys = materialize(
            key_counts.join(
                singletons.union(canonical).select(doc_key), "identity", "left_semi"
            )
        )
        keyed_docs = nest_columns(self._docs, identity=F.struct(*self._identity))
        deduplicated = lookup(
            keyed_docs, retained_keys.where("count = 1"), "identity", "left_semi"
        )
        # Only rows with a duplicate key need their text shuffled for deduplication.
        if not (duplicate_keys := retained_keys.where("count > 1")).isEmpty():
            deduplicated = deduplicated.union(
                lookup(
                    keyed_docs, duplicate_keys, "identity", "left_semi"
                ).dropDuplicates(["identity"])
            )
        return unnest_columns(deduplicated, {})

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct shingle sets as ``doc_id``, ``other_id`` and ``jaccard``.

        Each set is identified by its ``copy_of``. Unlike :meth:`components`, the output grows quadratically with the
        size of a near-duplicate cluster.
        """
        shingle_sets = materialize(self._sets())
        members = _build_neighbourhoods(shingle_sets).withColumns(
            {"root": F.col("node"), "settled": F.lit(False)}
        )
        edges = self._compare_in_tiles(
            materialize(members), shingle_sets, spanning=False
        ).distinct()
        doc_ids = self._nodes.select("node", "first.doc_id")
        doc_pairs = lookup(
            lookup(edges, doc_ids, "node"), doc_ids.toDF("other", "other_id"), "other"
        )
        sorted_ids = F.sort_array(F.array("doc_id", "other_id"))
        return doc_pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        )

    def _sets(self) -> DataFrame:
        shingle_sets = self._rows.where("shared IS NOT NULL").select(
            "node", "n_shingles", "shared", "signatures"
        )
        return shingle_sets.join(self._nodes, "node", "left_semi")

    def _component_firsts(self) -> DataFrame:
        """Return each node with its own canonical document (``first``) and its component's (``component_first``)."""
        with interim_tables(self._docs.sparkSession) as store:
            shingle_sets = store(self._sets())
            members = store(_build_neighbourhoods(shingle_sets).where("node != leader"))
            roots = connected_components(self._links_to_leaders(members, shingle_sets))
            members = _with_root(
                _with_root(members, roots, "leader", "leader_root"),
                roots,
                "node",
                "root",
            )
            members = store(
                members.withColumn("settled", F.col("root") == F.col("leader_root"))
            )
            pairwise_edges = self._compare_in_tiles(
                members, shingle_sets, spanning=True
            )
            roots = connected_components(
                roots.union(pairwise_edges.select("node", "other"))
            )
        nodes = _with_root(self._nodes, roots, "node", "root")
        return lookup(
            nodes,
            nodes.groupBy("root").agg(F.min("first").alias("component_first")),
            "root",
        )

    def _links_to_leaders(
        self, members: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        leaders = shingle_sets.select("node", "n_shingles", "shared").toDF(
            "leader", "leader_shingles", "leader_shared"
        )
        joined = lookup(
            lookup(members, shingle_sets.select("node", "shared"), "node"),
            leaders,
            "leader",
        )
        overlap = F.size(F.array_intersect("shared", "leader_shared")).cast("bigint")
        is_similar = F.exists(
            F.array(overlap),
            lambda n: self._scheme.similar(
                n, joined.n_shingles, joined.leader_shingles
            ),
        )
        return joined.where(is_similar).select("node", "leader")

    def _tilings(self, members: DataFrame) -> DataFrame:
        """Compute each neighbourhood's open and settled tile counts and its replicated row count (``visits``)."""
        is_settled = F.col("settled")
        size = F.col("n_shingles")
        min_tile_size = F.lit(self._tile_shingles).cast("bigint")
        open_shingles, settled_shingles = (
            F.sum(size * condition.cast("int"))
            for condition in (~is_settled, is_settled)
        )
        tile_size = F.least(
            F.greatest(F.ceil(open_shingles / TARGET_TILES), min_tile_size),
            min_tile_size * MAX_TILE_GROWTH,
        )
        n_open = F.ceil(open_shingles / tile_size)
        n_settled = F.ceil(settled_shingles / tile_size)
        n_replicas = F.count("*") * n_open + F.count_if(~is_settled) * n_settled
        is_oversized = (n_open > 0) & (F.sum(size) > min_tile_size)
        tilings = members.groupBy("leader").agg(
            n_open, n_settled, n_replicas, is_oversized
        )
        return tilings.toDF(
            "leader", "open_tiles", "settled_tiles", "visits", "crowded"
        )

    def _pooled(self, members: DataFrame) -> DataFrame:
        """Return the members with overlapping oversized neighbourhoods pooled, unless that increases replication.

        Members of a pool's largest component are marked as settled. A pool replaces every neighbourhood that it fully
        contains.
        """
        oversized, n_oversized = materialize_with_count(
            self._tilings(members).where("crowded").select("leader", "visits")
        )
        if not n_oversized:
            return members
        members_to_pool = lookup(members, oversized, "leader", "left_semi")
        nodes = materialize(
            members_to_pool.groupBy("node", "root", "n_shingles").agg(
                F.min("leader").alias("home")
            )
        )
        pools = connected_components(
            lookup(members_to_pool, nodes.select("node", "home"), "node").select(
                "leader", "home"
            )
        )
        nodes = _with_root(nodes, pools, "home", "leader")
        largest_components = mode_per_group(
            nodes, ["leader"], {"largest": F.col("root")}
        )
        pooled = materialize(
            lookup(nodes, largest_components, "leader").withColumn(
                "settled", F.col("root") == F.col("largest")
            )
        )

        unpooled_costs = (
            _with_root(oversized, pools, "leader", "pool")
            .groupBy("pool")
            .agg(F.sum("visits"))
        )
        selected_pools = (
            self._tilings(pooled)
            .join(unpooled_costs.toDF("leader", "apart"), "leader")
            .where("visits <= apart")
        )
        pooled = materialize(lookup(pooled, selected_pools, "leader", "left_semi"))
        by_leader = lookup(
            members, pooled.select("node", F.col("leader").alias("pool")), "node"
        ).groupBy("leader")
        containment = by_leader.agg(
            (
                (F.count("pool") == F.count("*")) & (F.min("pool") == F.max("pool"))
            ).alias("within")
        )
        columns = "leader", "node", "root", "n_shingles", "settled"
        unpooled = lookup(members, containment.where("within"), "leader", "left_anti")
        return materialize(unpooled.select(*columns).union(pooled.select(*columns)))

    def _compare_in_tiles(
        self, members: DataFrame, shingle_sets: DataFrame, spanning: bool
    ) -> DataFrame:
        """Verify the candidate pairs in each pair of tiles."""
        scheme = self._scheme

        def verify_tile_pair(tile_pair: pa.Table) -> pa.Table:
            return _verify_candidates(tile_pair, scheme, spanning)

        tile_pairs = self._visits(self._pooled(members), shingle_sets).groupBy(
            "leader", "low", "high"
        )
        return tile_pairs.applyInArrow(
            verify_tile_pair, "node bigint, other bigint, jaccard double"
        )

    def _visits(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Hash-partition each neighbourhood's open and settled members into separate tiles.

        Rows are replicated so that each open tile is paired with every tile in its neighbourhood.
        """
        is_settled, n_open, n_settled = map(
            F.col, ("settled", "open_tiles", "settled_tiles")
        )
        tilings = self._tilings(members)
        node_hash = F.xxhash64("node")
        tile_assignments = lookup(
            members, tilings.where(n_open > 0), "leader", "inner"
        ).select(
            "leader",
            "node",
            "root",
            F.when(is_settled, n_open + F.pmod(node_hash, n_settled))
            .otherwise(F.pmod(node_hash, n_open))
            .alias("tile"),
            F.when(is_settled, n_open).otherwise(n_open + n_settled).alias("meets"),
        )
        replicated = lookup(tile_assignments, shingle_sets, "node").withColumn(
            "met", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
        )
        return replicated.withColumns(
            {"low": F.least("tile", "met"), "high": F.greatest("tile", "met")}
        )


def _build_neighbourhoods(shingle_sets: DataFrame) -> DataFrame:
    """Map each node to the leaders of its shared signatures.

    A signature's leader is the set with the lowest fraction of unique shingles, as it is likely to be the original.
    """
    leader_rank = F.struct(
        (1 - F.size("shared") / F.col("n_shingles")).cast("float").alias("own_share"),
        "node",
    )
    postings = shingle_sets.select(
        "node", "n_shingles", leader_rank.alias("claim"), "signatures"
    )
    postings = postings.select(
        "node", "n_shingles", "claim", F.explode("signatures").alias("signature")
    )
    leaders = postings.groupBy("signature").agg(
        F.min("claim")["node"].alias("leader"), F.count("*").alias("signers")
    )
    members = lookup(
        postings.drop("claim"), leaders.where("signers > 1"), "signature", "inner"
    )
    return members.select("leader", "node", "n_shingles").distinct()


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    return lookup(df, roots.toDF(node_col, output_col), node_col).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _build_shingle_sets(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles, and its sorted, distinct (document, shingle) index pairs as two arrays."""
    # Pad short texts to the shingle width so that their only shingle does not include words from the next text.
    padding = np.where(block.lengths > 0, np.maximum(width - block.lengths, 0), 0)
    words = np.insert(block.words, np.repeat(np.cumsum(block.lengths), padding), 0)
    hashes = words
    for step in range(1, width):
        hashes = extend_hash(hashes[:-1], words[step:])
    lengths = block.lengths + padding
    counts = np.maximum(lengths - width + 1, 0)
    shingles, shingle_indices = np.unique(
        hashes[expand_ranges(lengths_to_offsets(lengths)[:-1], counts)],
        return_inverse=True,
    )
    pairs = np.sort(np.repeat(np.arange(len(counts)), counts) << 32 | shingle_indices)
    pairs = pairs[run_starts(pairs)]
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_indices = _build_shingle_sets(block, width)
    return shingles, np.bincount(shingle_indices)


def _profile_block(
    width: int, scheme: PrefixScheme, block: Block, totals: list[np.ndarray]
) -> pa.Table:
    """Build a profile row per document, with a shingle set digest for those that could have a match.

    Only the block's first document with each digest stores the shared shingles and signatures.
    """
    shingles, doc_indices, shingle_indices = _build_shingle_sets(block, width)
    frequencies = totals[0][shingle_indices]
    n_documents = len(block.lengths)
    sizes = np.bincount(doc_indices, minlength=n_documents)
    n_shared = np.bincount(doc_indices[frequencies > 1], minlength=n_documents)
    offsets = lengths_to_offsets(sizes)
    seen_digests = set()
    digests, shared, signatures = ([None] * n_documents for _ in range(3))
    for i in np.flatnonzero((sizes > 0) & (n_shared >= scheme.least_overlap(sizes))):
        doc_slice = slice(offsets[i], offsets[i + 1])
        tokens = shingles[shingle_indices[doc_slice]].view(np.int64)
        is_shared = frequencies[doc_slice] > 1
        digests[i] = xxhash.xxh3_128_digest(tokens.tobytes())
        if digests[i] not in seen_digests:
            seen_digests.add(digests[i])
            shared[i] = tokens[is_shared]
            signatures[i] = scheme.signatures(
                shared[i], frequencies[doc_slice][is_shared], len(tokens)
            )
    return pa.table(
        {
            "node": block.first_row + np.arange(n_documents),
            "doc_id": block.tags.field("doc_id"),
            "text_hash": block.tags.field("text_hash"),
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
        }
    )


class _IncidenceMatrix:
    """Member-by-value incidence matrix for a tile, with lookups by member or by value.

    Common values, such as template shingles, are stored in bitsets and compared 64 at a time. Rare values are stored
    in a forward index and an inverted index.
    """

    def __init__(self, value_lists: pa.ChunkedArray):
        self.lengths = pc.list_value_length(value_lists).to_numpy().astype(np.int64)
        member_indices = np.repeat(np.arange(len(value_lists)), self.lengths)
        value_ids = np.unique(
            pc.list_flatten(value_lists).to_numpy(), return_inverse=True
        )[1]
        is_common = np.bincount(value_ids) * COMMON_VALUE_DIVISOR >= len(value_lists)
        in_bitset = is_common[value_ids]

        bit_indices = lengths_to_offsets(is_common)[value_ids[in_bitset]]
        self._bits = np.zeros((len(value_lists), -(-is_common.sum() // 64)), np.uint64)
        np.bitwise_or.at(
            self._bits,
            (member_indices[in_bitset], bit_indices >> 6),
            np.uint64(1) << (bit_indices & 63).astype(np.uint64),
        )

        self._values = value_ids[~in_bitset]
        member_indices = member_indices[~in_bitset]
        self._n_values = np.bincount(member_indices, minlength=len(value_lists))
        self._n_holders = np.bincount(self._values)
        self._starts, self._holder_starts = lengths_to_offsets(
            self._n_values
        ), lengths_to_offsets(self._n_holders)
        self._holders = member_indices[np.argsort(self._values)]

    def sharing_with(self, member: int) -> np.ndarray:
        """Return a boolean mask of the members that share at least one value with ``member``."""
        rare_values = self._values[self._starts[member] : self._starts[member + 1]]
        mask = (self._bits & self._bits[member]).any(axis=1)
        mask[
            self._holders[
                expand_ranges(
                    self._holder_starts[rare_values], self._n_holders[rare_values]
                )
            ]
        ] = True
        return mask

    def overlaps(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Count the values that ``member`` shares with each of ``candidates``."""
        member_has_value = np.zeros(len(self._n_holders), bool)
        member_has_value[
            self._values[self._starts[member] : self._starts[member + 1]]
        ] = True
        hits = member_has_value[
            self._values[
                expand_ranges(self._starts[candidates], self._n_values[candidates])
            ]
        ]
        rare_overlaps = np.diff(
            lengths_to_offsets(hits)[lengths_to_offsets(self._n_values[candidates])]
        )
        return rare_overlaps + np.bitwise_count(
            self._bits[candidates] & self._bits[member]
        ).sum(axis=1, dtype=np.int64)


def _verify_candidates(
    tile_pair: pa.Table, scheme: PrefixScheme, spanning: bool
) -> pa.Table:
    """Return the matching pairs between two tiles or within one. If ``spanning``, skip pairs known to be connected."""
    nodes, sizes, roots = (
        tile_pair[name].to_numpy().copy() for name in ("node", "n_shingles", "root")
    )
    is_probe, is_pending = (
        tile_pair["tile"].to_numpy() == tile_pair[side].to_numpy()
        for side in ("low", "high")
    )
    signatures = _IncidenceMatrix(tile_pair["signatures"])
    shingles = _IncidenceMatrix(tile_pair["shared"])
    edges = []
    for member in np.flatnonzero(is_probe):
        is_pending[member] = False
        passes_size_filter = scheme.similar(
            np.minimum(shingles.lengths, shingles.lengths[member]), sizes, sizes[member]
        )
        candidates = np.flatnonzero(
            signatures.sharing_with(member)
            & is_pending
            & passes_size_filter
            & (roots != roots[member])
        )
        overlaps = shingles.overlaps(member, candidates)
        matches = np.flatnonzero(
            scheme.similar(overlaps, sizes[candidates], sizes[member])
        )
        if spanning and len(matches):
            matched_roots, first_indices = np.unique(
                roots[candidates[matches]], return_index=True
            )
            roots[np.isin(roots, matched_roots)] = roots[member]
            matches = matches[first_indices]
        for other, overlap in zip(candidates[matches], overlaps[matches]):
            low, high = sorted(nodes[[member, other]])
            edges.append(
                {
                    "node": low,
                    "other": high,
                    "jaccard": overlap / (sizes[member] + sizes[other] - overlap),
                }
            )
    return pa.Table.from_pylist(
        edges,
        pa.schema({"node": pa.int64(), "other": pa.int64(), "jaccard": pa.float64()}),
    )
