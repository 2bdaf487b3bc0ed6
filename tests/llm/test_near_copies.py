import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, prose, table, words
from tillcraft.llm import blocks
from tillcraft.llm.components import connected_components
from tillcraft.llm.near_copies import JaccardJoin, _IncidenceMatrix
from tillcraft.llm.prefixes import PrefixScheme
from tillcraft.llm.queries import near_copy_components
from tillcraft.llm.tables import read_table


def shingles(text, width):
    tokens = words(text, lower=True)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard_join(texts, width, threshold_pct):
    """Return all matching pairs with their similarity, and each document's shingle count and component ID."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components, edges = {doc_id: doc_id for doc_id in sets}, {}
    for left, right in combinations(sorted(sets), 2):
        overlap = len(sets[left] & sets[right])
        union = len(sets[left]) + len(sets[right]) - overlap
        if overlap and 100 * overlap >= threshold_pct * union:
            edges[left, right] = overlap / union
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return edges, {doc_id: (len(sets[doc_id]), components[doc_id]) for doc_id in sets}


def make_near_duplicates():
    """Generate clusters in which each text is an edit of an earlier one, so many pairs lie near the threshold."""
    rng, texts = random.Random(3), []
    for cluster_id, length in enumerate((10, 20, 40, 70, 130, 270)):
        versions = [prose(cluster_id, length).split()]
        for _ in range(40):
            version = list(rng.choice(versions))
            for _ in range(rng.randint(0, 1 + length // 40)):
                pos = rng.choice([rng.randrange(len(version)), len(version) - 1])
                version[pos : pos + 1] = rng.choices(
                    ["x", "y", f"z{rng.random()}"], k=rng.randint(0, 2)
                )
            versions.append(version)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return texts


def test_query_matches_brute_force(spark, tiny):
    texts = dict(
        read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    result = {
        row.doc_id: (row.n_shingles, row.component_id)
        for row in near_copy_components(spark, tiny).collect()
    }
    assert result == brute_force_jaccard_join(texts, 4, 85)[1]


def test_combination_signatures_and_tiling_find_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(blocks, "SHARD_KEYS", 5_000)
    texts = make_near_duplicates()
    edges, expected = brute_force_jaccard_join(dict(enumerate(texts)), 4, 85)
    join = JaccardJoin(
        documents(spark, texts), 4, 0.85, class_limits=(3, 12), tile_shingles=700
    )
    result = join.components().collect()
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in result
    } == expected
    assert 10 < len({row.component_id for row in result}) < 150
    canonical_ids = {row.copy_of for row in result}
    expected_pairs = {
        pair: jaccard for pair, jaccard in edges.items() if canonical_ids >= set(pair)
    }
    assert {
        (row.doc_id, row.other_id): row.jaccard for row in join.pairs().collect()
    } == pytest.approx(expected_pairs)


@pytest.mark.parametrize("tile_shingles, visits_each", [(15_000, 6), (1_500, 9)])
def test_templated_texts_share_one_group_and_cluster_correctly(
    spark, monkeypatch, tile_shingles, visits_each
):
    rng = random.Random(7)
    visits = []
    original_visits = JaccardJoin._visits
    passages = [
        " ".join(f"w{passage}x{word}" for word in range(9)) for passage in range(24)
    ]
    texts = [
        " ".join(f"{passage} {rng.choice('ab')}" for passage in passages)
        for _ in range(300)
    ]
    monkeypatch.setattr(
        JaccardJoin,
        "_visits",
        lambda *args: _record_visits(visits, original_visits(*args)),
    )
    result = (
        JaccardJoin(documents(spark, texts), 4, 0.85, tile_shingles=tile_shingles)
        .components()
        .collect()
    )
    expected = brute_force_jaccard_join(dict(enumerate(texts)), 4, 85)[1]
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in result
    } == expected
    assert 20 < len({component for _, component in expected.values()}) < 280
    assert len({row.leader for row in visits}) == 1 and len(
        visits
    ) <= visits_each * len(texts)


@pytest.mark.parametrize("n_common, n_rare", [(0, 9), (70, 0), (70, 3)])
def test_incidence_matrix_counts_overlaps_across_bitsets_and_lists(n_common, n_rare):
    rng = random.Random(2)
    sets = [
        {
            *rng.sample(range(130), n_common),
            *rng.sample(range(-400, 0), rng.randint(0, n_rare)),
        }
        for _ in range(200)
    ]
    incidence = _IncidenceMatrix(
        pa.chunked_array([list(map(list, sets))], pa.list_(pa.int64()))
    )
    for i, probe_set in enumerate(sets):
        expected = [len(probe_set & other) for other in sets]
        assert incidence.overlaps(i, np.arange(len(sets))).tolist() == expected
        assert incidence.sharing_with(i).tolist() == list(map(bool, expected))


def _record_visits(recorded, visits_df):
    recorded.extend(visits_df.select("leader").collect())
    return visits_df


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(5)
    scheme = PrefixScheme(threshold, (4, 8))
    for _ in range(600):
        union_size = int(rng.integers(1, 150))
        tokens = rng.integers(-(2**62), 2**62, union_size)
        frequencies = np.sort(rng.integers(rng.integers(2, 11), 12, union_size))
        # The sets differ in their rarest tokens, which is the worst case for prefix filtering.
        n_differing = union_size - scheme.least_overlap(union_size)
        side = np.concatenate(
            [
                rng.random(n_differing) < rng.random(),
                np.full(union_size - n_differing, 2),
            ]
        )
        signatures = [
            scheme.signatures(tokens[mask], frequencies[mask], int(mask.sum()))
            for mask in (side != 0, side != 1)
        ]
        assert set(signatures[0]) & set(signatures[1])


def test_frequent_tokens_yield_only_combination_signatures_with_linear_count():
    tokens = np.random.default_rng(0).integers(0, 2**62, 20_000)
    signatures = PrefixScheme(Fraction(17, 20), (4, 8)).signatures(
        tokens, np.full(20_000, 100), 20_000
    )
    assert len(signatures) < 40_000 and set(signatures).isdisjoint(tokens.tolist())


def test_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    numbers = [str(number) for number in range(23)]
    texts = [
        " ".join(numbers),
        " ".join(numbers[:20]),
        " ".join(numbers[4:]),
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
    ]
    result = (
        JaccardJoin(documents(spark, texts), 4, 0.85)
        .components()
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in result] == [20, 17, 16, 1, 1, 1, 1, 1]
    assert [row.component_id for row in result] == [0, 0, 2, 3, 3, 5, 6, 7]


def test_handles_edge_case_rows(odd):
    join = JaccardJoin(odd)
    result = Counter(
        (row.doc_id, row.n_shingles, row.component_id)
        for row in join.components().collect()
    )
    assert result == Counter(
        (row[0], len(shingles(row[1], 5)), row[0]) for row in EDGE_CASE_ROWS
    )
    deduplicated_df = join.representatives()
    assert deduplicated_df.columns == odd.columns
    assert Counter(row[:5] for row in deduplicated_df.collect()) == Counter(
        set(EDGE_CASE_ROWS)
    )


def test_empty_table_has_no_components(empty):
    assert JaccardJoin(empty).components().count() == 0


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(1).sample(range(1, 65), 64)
    edges = table(
        spark, [*zip(nodes, nodes[1:]), (100, 101), (7, 7)], "one bigint, other bigint"
    )
    assert dict(connected_components(edges).collect()) == {
        **dict.fromkeys(range(2, 65), 1),
        101: 100,
    }
