from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, table, words
from tillcraft.llm.mixing import Mixture, mix_documents, mixture_budgets
from tillcraft.llm.queries import mixed_corpus
from tillcraft.llm.settings import TRAINING_MIXTURE
from tillcraft.llm.tables import read_table

NESTED_MIXTURE = Mixture(
    weights={
        "domain": {"web": 3, "books": 1},
        "lang": {"en": 2},
        "source": {"spam": 0},
    },
    domains={"novels": "books"},
    total_tokens=1200,
    max_epochs=2,
)
LEAVES = [
    ("en", "blog"),
    ("en", "crawl"),
    ("de", "crawl"),
    ("en", "novels"),
    ("fr", "spam"),
]


@pytest.mark.parametrize(
    ("sizes", "budgets"),
    [
        pytest.param(
            [900, 900, 900, 900, 900],
            [300, 300, 300, 300, 0],
            id="weights multiply down the tree",
        ),
        pytest.param(
            [50, 900, 900, 900, 900],
            [100, 500, 300, 300, 0],
            id="a sibling makes up a shortage",
        ),
        pytest.param(
            [50, 100, 900, 900, 900],
            [100, 200, 600, 300, 0],
            id="then the domain's other language",
        ),
        pytest.param(
            [50, 100, 150, 900, 900],
            [100, 200, 300, 600, 0],
            id="and only then another domain",
        ),
        pytest.param(
            [1, 2, 3, 4, 900],
            [2, 4, 6, 8, 0],
            id="a corpus that is too small gives all it has",
        ),
    ],
)
def test_allocates_budgets_hierarchically(spark, sizes, budgets):
    docs = table(
        spark,
        [(i, None, *leaf, size) for i, (leaf, size) in enumerate(zip(LEAVES, sizes))],
        DOCUMENTS_SCHEMA,
    )
    result = {
        (row.lang, row.source): row.budget
        for row in mixture_budgets(docs, NESTED_MIXTURE, F.col("n_chars")).collect()
    }
    assert result == dict(zip(LEAVES, budgets))


def test_siblings_spanning_multiple_ranges_share_one_fill_level(spark):
    docs = table(
        spark,
        [(i, None, "en", f"site{i}", i) for i in range(1, 3001)],
        DOCUMENTS_SCHEMA,
    )
    capped_supply = sum(min(i, 1700) for i in range(1, 3001))
    mixture = Mixture(total_tokens=capped_supply + 77, max_epochs=1)
    budgets = mixture_budgets(docs, mixture, F.col("n_chars")).collect()
    assert Counter(row.budget - min(row.tokens, 1700) for row in budgets) == {
        0: 2923,
        1: 77,
    }
    assert all(row.budget <= row.tokens for row in budgets)


def test_each_leaf_samples_a_prefix_of_its_shuffled_epochs(spark):
    rows = [
        (i, "w " * (1 + i % 7), "en", "big" if i % 5 else "small", None)
        for i in range(200)
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    mixture = Mixture(total_tokens=801, max_epochs=3, seed=4)
    all_samples = (
        mix_documents(docs, replace(mixture, total_tokens=10**6))
        .orderBy("epoch", "draw")
        .collect()
    )
    assert Counter(row.doc_id for row in all_samples) == dict.fromkeys(range(200), 3)
    assert [row.doc_id for row in all_samples[:200]] != [
        row.doc_id for row in all_samples[200:400]
    ]

    remaining = {"small": 401, "big": 400}
    expected = []
    for row in all_samples:
        if remaining[row.source] > 0:
            expected.append(row)
            remaining[row.source] -= row.n_tokens
    reordered = table(spark, rows[::-1], DOCUMENTS_SCHEMA, partitions=3)
    assert (
        mix_documents(reordered, mixture).orderBy("epoch", "draw").collect() == expected
    )
    assert {row.source: row.epoch for row in expected} == {"big": 0, "small": 2}


def allocate(supplies, budget, weights):
    """Return each leaf's exact budget, capping children at their supply and redistributing the rest by weight."""
    if not weights:
        return {(): budget}
    children = defaultdict(dict)
    for path, supply in supplies.items():
        children[path[0]][path[1:]] = supply
    allocations = {}
    pending = {child: weights[0].get(child, 1) for child in children}
    for child in sorted(
        children, key=lambda child: sum(children[child].values()) / pending[child]
    ):
        share = min(
            sum(children[child].values()),
            budget * pending[child] / sum(pending.values()),
        )
        allocations |= {
            (child, *path): quota
            for path, quota in allocate(children[child], share, weights[1:]).items()
        }
        budget -= share
        del pending[child]
    return allocations


def test_query_matches_recursive_allocation_and_sequential_sampling(spark, small):
    mixture = TRAINING_MIXTURE
    leaves = defaultdict(list)
    draws = [
        F.xxhash64(F.lit(mixture.seed), F.lit(epoch), F.xxhash64("doc_id", "text"))
        for epoch in range(3)
    ]
    for row in (
        read_table(spark, small, "documents")
        .withColumn("draws", F.array(draws))
        .collect()
    ):
        leaf = mixture.domains.get(row.source, "web"), row.lang, row.source
        leaves[leaf] += [
            (epoch, draw, row.doc_id, len(words(row.text)))
            for epoch, draw in enumerate(row.draws)
        ]
    supplies = {
        leaf: sum(size for *_, size in candidates)
        for leaf, candidates in leaves.items()
    }
    weights = [mixture.weights[level] for level in ("domain", "lang", "source")]
    sampled = {(row.epoch, row.doc_id) for row in mixed_corpus(spark, small).collect()}
    for leaf, remaining in allocate(
        supplies, sum(supplies.values()) / 3, weights
    ).items():
        for epoch, _, doc_id, size in sorted(leaves[leaf]):
            # Budgets are rounded to whole tokens at each of the three levels.
            assert abs(remaining) < 3 or ((epoch, doc_id) in sampled) == (remaining > 0)
            remaining -= size


def test_handles_edge_case_rows(odd, empty):
    result = mix_documents(odd, Mixture(corpus_share=2, max_epochs=2)).collect()
    rows_with_tokens = [row for row in EDGE_CASE_ROWS if row[2:4] != (None, None)]
    assert Counter(row[:5] for row in result) == Counter(rows_with_tokens * 2)
    assert {(row.leaf, row.domain, row.epoch) for row in result} == {
        ("extra", "web", 0),
        ("extra", "web", 1),
    }
    assert mix_documents(empty, NESTED_MIXTURE).collect() == []


def test_rejects_invalid_mixture_config():
    for kwargs in (
        {"weights": {"site": {}}},
        {"weights": {"lang": {"en": -1}}},
        {"max_epochs": -1},
    ):
        with pytest.raises(ValueError):
            Mixture(**kwargs)
