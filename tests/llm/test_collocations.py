import random
import re
from collections import Counter

import duckdb
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, lower_ascii, table
from tests.support import SQL_FILES, assert_tables_equal, rows
from tillcraft.llm import collocations
from tillcraft.llm.collocations import mine_collocations, phrase_counts
from tillcraft.llm.queries import top_collocations


def count_ngrams(docs, max_words):
    counts = Counter()
    for _, text, lang, *_ in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, words[start:end]) for end in ends
                )
    return counts


def brute_force_collocations(docs, max_words, min_count, absorb_percent, top_k):
    counts = count_ngrams(docs, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= absorb_percent * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        split_counts = [
            (counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 1000 * count * total // (pair[0] * pair[1])
        )
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                total,
                1000 * count * total // (left * right),
            )
        )
    ranks, result = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        result += [(lang, ranks[lang], *rest)] * (ranks[lang] <= top_k)
    return sorted(result)


@pytest.fixture(scope="module")
def babble():
    """Random documents with a small vocabulary, so that n-grams of every length are frequent, tie and overlap."""
    rng = random.Random(4)
    vocabulary = [
        "a",
        "a",
        "B",
        "É",
        "é",
        "🙂",
        "～",
        "new york",
        "new york city hall",
        "x y",
        "ha ha ha",
        "rare",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "\r\n", "?!"]

    def generate_text():
        words = [
            rng.choice(vocabulary).replace("rare", f"r{rng.randrange(999)}")
            for _ in range(rng.randrange(60))
        ]
        return "".join(word + rng.choice(separators) for word in words)

    return [
        (doc_id, generate_text(), rng.choice(["en", "en", "und", None, ""]), "web", 0)
        for doc_id in range(300)
    ]


@pytest.mark.parametrize("settings", [(5, 4, 100, 10_000), (3, 1, 60, 25)])
def test_collocations_match_brute_force(spark, babble, settings):
    expected = brute_force_collocations(babble, *settings)
    assert len(expected) > 70
    assert (
        rows(
            mine_collocations(
                table(spark, babble, DOCUMENTS_SCHEMA, 3), "lang", *settings
            )
        )
        == expected
    )


@pytest.mark.parametrize("filter_words", [1, 7])
def test_saturated_filter_does_not_affect_counts(
    spark, babble, monkeypatch, filter_words
):
    monkeypatch.setattr(collocations, "MAX_FILTER_WORDS", filter_words)
    counts = count_ngrams(babble, 4).items()
    expected = sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts
        if count >= 6
    )
    assert (
        rows(
            phrase_counts(
                table(spark, babble, DOCUMENTS_SCHEMA), max_words=4, min_count=6
            )
        )
        == expected
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch, empty):
    total = 2 * 10**13 + 1
    left = 3 * 10**11
    right = 2 * 10**10 + 1
    joint = 10**10 + 7
    counts = [
        ("en", "", 0, total),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "a b", 2, joint),
    ]
    counts = table(
        spark, counts, "stratum string, phrase string, n_words int, count bigint"
    )
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts)
    assert rows(mine_collocations(empty), "score") == [
        (1000 * joint * total // (left * right),)
    ]


def test_query_matches_reference_sql(spark, small):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{small}/documents.parquet'")
        expected = connection.sql(
            SQL_FILES["top_collocations"].read_text()
        ).to_arrow_table()
    assert expected.num_rows
    assert_tables_equal(top_collocations(spark, small).toArrow(), expected)


def test_handles_edge_case_rows(odd, empty):
    conflicting_df = odd.selectExpr(
        "*", "1 AS words", "1 AS word", "1 AS piece", "1 AS count"
    )
    assert rows(
        mine_collocations(conflicting_df, min_count=2)
    ) == brute_force_collocations(EDGE_CASE_ROWS, 5, 2, 100, 2000)
    assert rows(mine_collocations(empty)) == []
