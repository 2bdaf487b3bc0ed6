import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, documents, words
from tillcraft.llm import blocks, language_model
from tillcraft.llm.language_model import fit_mixture_weights, score_documents
from tillcraft.llm.queries import language_model_scores
from tillcraft.llm.tables import read_table

END = ("end",)


def tokens(text):
    return [*words(text, lower=True), END]


def make_markov_text(seed):
    """Generate text from a nearly deterministic second-order Markov chain."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(12), rng.randrange(12)]
    for _ in range(40):
        word_ids.append(
            (word_ids[-2] * 5 + word_ids[-1] + 1) % 12
            if rng.random() < 0.9
            else rng.randrange(12)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_counts_and_base_scores_match_brute_force_across_blocks_and_shards(
    spark, tiny, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 40_000)
    monkeypatch.setattr(blocks, "SHARD_KEYS", 9_000)
    texts = dict(
        read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not held_out[doc_id]
        for token in tokens(text)
    )
    total = counts.total()
    result = language_model_scores(spark, tiny).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        doc_tokens = tokens(texts[row.doc_id])
        assert row[1:5] == (
            held_out[row.doc_id],
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        assert row.base_score == pytest.approx(base_score)
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


def test_scores_match_brute_force_mixture_with_learned_weights(spark, monkeypatch):
    original = language_model.learn_weights
    learned = []
    monkeypatch.setattr(
        language_model,
        "learn_weights",
        lambda *args: learned.append(original(*args)) or learned[0],
    )
    texts = [make_markov_text(seed) for seed in range(200)] + ["w1 unseen w2 w3"]
    result = score_documents(
        documents(spark, texts), F.col("doc_id") % 4 == 0
    ).collect()

    def extract_ngrams(text):
        padded = [None, None, *tokens(text)]
        return [
            [tuple(padded[i - lookback : i + 1]) for lookback in range(3)]
            for i in range(2, len(padded))
        ]

    counts = Counter(
        gram
        for i, text in enumerate(texts)
        if i % 4
        for grams in extract_ngrams(text)
        for gram in grams
    )
    context_counts = Counter()
    for gram, count in counts.items():
        context_counts[gram[:-1]] += count
    for row in result:
        expected = 0
        for grams in extract_ngrams(texts[row.doc_id]):
            usable_grams = [gram for gram in grams if context_counts[gram[:-1]]]
            weights = learned[0][
                64 * len(usable_grams)
                + context_counts[usable_grams[-1][:-1]].bit_length()
            ]
            estimates = [
                1 / 14,
                *[counts[gram] / context_counts[gram[:-1]] for gram in usable_grams],
            ]
            assert weights[: len(estimates)].sum() == pytest.approx(1)
            expected += math.log10(weights[: len(estimates)] @ estimates)
        assert row.score == pytest.approx(expected)
    # Only trigrams capture the transition rule; a unigram model would have a perplexity of about 12.
    assert np.median([row.perplexity for row in result if row.held_out]) < 2.6


def test_weights_use_held_out_counts_to_avoid_overfitting_trigrams(spark):
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(30)}" for _ in range(50)) for _ in range(120)]
    result = (
        score_documents(documents(spark, texts), F.col("doc_id") % 4 == 0)
        .where("held_out")
        .collect()
    )
    assert sum(row.score for row in result) == pytest.approx(
        sum(row.base_score for row in result), rel=0.02
    )


def test_leave_one_out_score_matches_held_out_score(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        [" ".join(f"w{rng.randrange(30)}" for _ in range(50)) for _ in range(120)],
    )
    in_sample, held_out = (
        score_documents(docs, F.col("doc_id") == n).where("doc_id = 7").first()
        for n in (-1, 7)
    )
    assert held_out.unseen_score == held_out.score
    assert (
        in_sample.score
        > in_sample.unseen_score
        == pytest.approx(held_out.score, rel=0.005)
    )


def test_expectation_maximisation_recovers_known_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    observed_counts = np.array([0.25, 0.75]) @ components * 1e6
    assert fit_mixture_weights(components, observed_counts) == pytest.approx(
        [0.25, 0.75], abs=1e-3
    )


def test_scores_every_edge_case_row(odd):
    result = score_documents(odd, F.col("doc_id") == 5, order=2).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in result) == Counter(
        (r[0], len(tokens(r[1]))) for r in EDGE_CASE_ROWS
    )
    assert {row.train_tokens for row in result} == {
        sum(len(tokens(row[1])) for row in EDGE_CASE_ROWS if row[0] != 5)
    }
    assert all(
        -math.inf < row.unseen_score < 0 and -math.inf < row.score < 0 for row in result
    )


def test_scores_are_zero_without_training_documents(spark, empty):
    result = score_documents(
        documents(spark, ["a b", None]), F.lit(True), order=1
    ).collect()
    assert [(row.n_known, row.base_score, row.score) for row in result] == [
        (0, 0, 0)
    ] * 2
    assert score_documents(empty, order=1).count() == 0
