import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, documents, corrupted_prose, prose, words
from tillcraft.llm.classifier import (
    LABELING_FUNCTIONS,
    LabelModel,
    QualityClassifier,
    apply_labeling_functions,
)
from tillcraft.llm.queries import quality_scores
from tillcraft.llm.tables import read_table


def reference_votes(text):
    tokens, n_words = words(text), len(words(text))
    metrics = {
        "symbols": len(re.findall(r"[#*$%&|<>]+", text)) / n_words,
        "capitals": len(re.findall("[A-Z]{2,}", text)) / n_words,
        "odd_marks": len(re.findall(r"[!-&(-+/:-@\[-`{-~]+", text)) / n_words,
        "stutter": sum(left == right for left, right in pairwise(tokens)) / n_words,
        "variety": math.log(len(set(tokens)), n_words) if n_words > 1 else 0.8,
        "function_words": len(
            set(tokens) & set("the of and to a in is that it for".split())
        )
        / max(math.log(n_words), 1),
        "sentences": len(re.findall(r"[a-z][.?!]\s[A-Z][a-z]", text)) / n_words,
        "length": n_words,
    }
    normalized = [
        (metrics[name] - lf.bad) / (lf.good - lf.bad)
        for name, lf in LABELING_FUNCTIONS.items()
    ]
    return [(value >= 1) - (value <= 0) for value in normalized]


def reference_log_odds(votes):
    p_good = [0.1 if doc_votes.count(-1) >= 2 else 0.9 for doc_votes in votes]
    for _ in range(200):
        likelihoods = []
        for label, weights, prior in (
            (1, p_good, sum(p_good) + 2),
            (-1, [1 - p for p in p_good], len(p_good) - sum(p_good) + 1),
        ):
            accuracies = [
                (sum(w for w, v in zip(weights, lf_votes) if v == label) + 2)
                / (sum(w for w, v in zip(weights, lf_votes) if v) + 3)
                for lf_votes in zip(*votes)
            ]
            vote_probs = [
                [a if v == label else 1 - a for a, v in zip(accuracies, doc_votes) if v]
                for doc_votes in votes
            ]
            likelihoods.append(
                [prior * math.prod(doc_probs) for doc_probs in vote_probs]
            )
        p_good = [
            joint_good / (joint_good + joint_bad)
            for joint_good, joint_bad in zip(*likelihoods)
        ]
    return [
        math.log(joint_good / joint_bad) for joint_good, joint_bad in zip(*likelihoods)
    ]


def test_votes_label_model_and_scores_match_brute_force(spark):
    texts = [
        corrupted_prose(i // 3) if i % 3 == 0 else prose(i, 10 + i) for i in range(36)
    ] + ["x", "of the"]
    docs = documents(spark, texts)
    votes = [reference_votes(text) for text in texts]
    classifier = QualityClassifier.fit(docs, n_features=256)
    hashing_tf = HashingTF(numFeatures=256)
    votes_df = docs.select(apply_labeling_functions(F.col("text")).alias("votes"))
    assert [row.votes for row in votes_df.collect()] == votes

    for text, log_odds, row in list(
        zip(texts, reference_log_odds(votes), classifier.score(docs).collect())
    )[-6:]:
        terms = Counter(
            words(text) + re.findall(f"[{re.escape(string.punctuation)}]+", text)
        )
        terms.update(
            {
                "a word": len(words(text)),
                "in capitals": len(re.findall("[A-Z]{2,}", text)),
            }
        )
        terms.update(
            {"said again": sum(left == right for left, right in pairwise(words(text)))}
        )
        features = np.bincount(
            [hashing_tf.indexOf(term) for term in terms], list(terms.values()), 256
        )
        margin = (
            log_odds
            + classifier.intercept
            + features @ classifier.weights / np.linalg.norm(features)
        )
        assert math.log(row.score / (1 - row.score)) == pytest.approx(margin, abs=1e-4)


def test_rejects_out_of_distribution_junk(spark, small):
    rng = random.Random(0)
    # Synthetic gibberish and spam.
    alphabets = "bcdfghjklmnpqrstvwxz", string.digits
    texts = [
        " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(200))
        for alphabet in alphabets
    ]
    texts += ["buy cheap pills now " * 80, "x"]
    classifier = QualityClassifier.fit(read_table(spark, small, "documents"))
    assert [
        row.kept for row in classifier.score(documents(spark, texts)).collect()
    ] == [False] * 4


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.5])
    labels = np.where(rng.random((60_000, 1)) < 0.8, 1, -1)
    votes = np.where(rng.random((60_000, 5)) < accuracies, labels, -labels) * (
        rng.random((60_000, 5)) < 0.7
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.8, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_classifier_is_accurate_on_held_out_documents(spark):
    docs = documents(
        spark, [corrupted_prose(i // 5) if i % 5 == 0 else prose(i) for i in range(800)]
    )
    classifier = QualityClassifier.fit(docs.where("doc_id < 600"), training_texts=400)
    result = classifier.score(docs.where("doc_id >= 600")).collect()
    assert np.mean([row.kept == (row.doc_id % 5 > 0) for row in result]) > 0.98


def test_query_agrees_with_held_out_manual_labels(spark, small):
    labeled_df = quality_scores(spark, small).join(
        read_table(spark, small, "labels"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99


def test_handles_edge_case_rows(odd, empty):
    result = QualityClassifier.fit(odd).score(odd).collect()
    assert [row[:5] for row in result] == EDGE_CASE_ROWS
    assert [(row.score, row.kept) for row in result[:3]] == [(0, False)] * 3
    assert all(row.kept and row.features == "extra" for row in result[3:8])
    untrained = QualityClassifier.fit(empty)
    assert untrained.score(empty).collect() == []
    assert [
        (row.score, row.kept)
        for row in untrained.score(odd.where("doc_id = 5")).collect()
    ] == [(0.5, True)]
