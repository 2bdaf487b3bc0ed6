import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, prose, table
from tillcraft.llm.fingerprints import (
    fingerprint_documents,
    estimate_jaccard,
    phrase_signature,
    lz78_phrases,
)


def compute_similarities(spark, pairs):
    pairs_df = table(spark, pairs, "one string, other string", 1)
    signatures_df = pairs_df.select(
        *[phrase_signature(F.col(name)).alias(name) for name in pairs_df.columns]
    )
    return [
        row[0]
        for row in signatures_df.select(
            estimate_jaccard(F.col("one"), F.col("other"))
        ).collect()
    ]


def trie_phrases(text):
    """Return the LZ78 phrases of a text using a trie-based reference implementation."""
    root, phrases, start = {}, set(), 0
    node = root
    for end, character in enumerate(text, 1):
        if character in node:
            node = node[character]
        else:
            phrases.add(text[start:end])
            node[character], node, start = {}, root, end
    return phrases


def jaccard(left, right):
    return len(trie_phrases(left) & trie_phrases(right)) / len(
        trie_phrases(left) | trie_phrases(right)
    )


def test_lz78_phrases_are_shortest_unseen_substrings():
    assert lz78_phrases("aababcabcdab") == {"a", "ab", "abc", "abcd"}
    assert lz78_phrases("🙂🙂é") == {"🙂", "🙂é"}


def test_similarity_is_exact_for_small_sets(spark):
    pairs = [
        ("aababc", "aabd"),
        ("abc", "xyz"),
        (None, ""),
        (None, "a"),
        (prose(1), prose(1)),
    ]
    assert compute_similarities(spark, pairs) == [0.5, 0, 1, 0, 1]


def test_similarity_approximates_jaccard_and_decreases_with_edits(spark):
    text = prose(1, 1500)
    replacement = prose(2, 1500).upper()
    pairs = [
        (text, text[:prefix_len] + replacement[prefix_len:])
        for prefix_len in (8000, 5000, 2000, 0)
    ]
    estimated = compute_similarities(spark, pairs)
    assert estimated == pytest.approx([jaccard(*pair) for pair in pairs], abs=0.12)
    assert estimated == sorted(estimated, reverse=True)


def test_edge_case_signatures_are_bottom_k_hashes_of_full_text(odd, empty):
    result = fingerprint_documents(odd).collect()
    assert [row[:5] for row in result] == EDGE_CASE_ROWS
    for row in result:
        hashes = sorted(
            {
                xxhash.xxh3_64_intdigest(phrase.encode()) >> 33
                for phrase in trie_phrases(row.text or "")
            }
        )[:128]
        assert (row.signature, row.fingerprint) == (
            hashes,
            "".join(f"{value:08x}" for value in hashes),
        )
    assert fingerprint_documents(empty).collect() == []
