import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise, takewhile
from math import ceil, comb

from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    corrupted_prose,
    prose,
    table,
    words,
)
from tillcraft.llm.quality_rules import (
    RiskControl,
    allowed_failures,
    calibrate_cutoffs,
    apply_quality_rules,
)
from tillcraft.llm.queries import quality_verdicts
from tillcraft.llm.tables import read_table

LABELS_SCHEMA = "doc_id bigint, quality int"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeats = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * n_repeats > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def reference_allowed_failures(trials, rate, alpha):
    pmf = (
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(trials + 1)
    )
    return len(list(takewhile(lambda cdf: cdf <= alpha, accumulate(pmf))))


def make_text_with_symbols(seed, n_symbols):
    return f"{prose(seed, 30)} {'#' * n_symbols}"


def test_metrics_match_brute_force(spark, empty):
    rng, letters = random.Random(0), list("abcdefghi")
    fragments = [
        "a ",
        "b ",
        "A\t",
        "a b a b a b ",
        "\n",
        " \n",
        "é🙂# ",
        "\r\n",
        "<\xa0> ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    ] + ["x " * 8, "x " * 9]
    texts += [
        " ".join(letters + [f"w{i}" for i in range(n_unique)] + letters)
        for n_unique in (41, 42)
    ]
    result = apply_quality_rules(
        documents(spark, texts),
        calibrate_cutoffs(empty, table(spark, [], LABELS_SCHEMA)),
    ).collect()
    assert len(result) == len(texts)
    for row in result:
        assert tuple(row[name] for name in METRIC_COLUMNS) == measures(row.text)
        assert (row.kept, row.certified) == (not row.base_failed, False)


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(trials):
        pmf = (
            Fraction(comb(trials, k) * 19 ** (trials - k), 20**trials)
            for k in range(trials + 1)
        )
        return (
            len(list(takewhile(lambda cdf: cdf <= Fraction(1, 100), accumulate(pmf))))
            - 1
        )

    trials_df = table(
        spark, [(n,) for n in (0, 1, 89, 90, 129, 130, 1000, 15_000)], "n bigint"
    )
    result = dict(
        trials_df.select("n", allowed_failures(F.col("n"), 0.05, 0.01)).collect()
    )
    assert result == {n: compute_exact_bound(n) for n in result} and (
        result[89],
        result[90],
    ) == (-1, 0)


def test_per_stratum_cutoffs_limit_false_rejections_on_held_out_documents(spark):
    # Symbols are normal in "code" and "rare". The classes overlap in the null stratum, so only the bound limits its cutoff.
    rng, rows, labels = random.Random(1), [], []
    symbol_ranges = {
        ("code", 1): (60, 90),
        (None, 1): (0, 40),
        (None, 0): (20, 90),
        ("rare", 1): (60, 90),
    }
    for (lang, quality), symbol_range in symbol_ranges.items():
        for i in range(20 if lang == "rare" else 1200):
            labels += [(len(rows), quality)] * (i % 2)
            rows.append(
                (
                    len(rows),
                    make_text_with_symbols(len(rows), rng.randint(*symbol_range)),
                    lang,
                    str(quality),
                    None,
                )
            )
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    cutoffs = calibrate_cutoffs(
        docs,
        table(spark, labels, LABELS_SCHEMA),
        risk=RiskControl(0.1, false_rejection_cost=0),
    )
    certified = {row.stratum: (row.n_good, row.blocks) for row in cutoffs.collect()}
    assert certified == dict.fromkeys(
        ["code", None],
        (600, reference_allowed_failures(600, Fraction(1, 10), Fraction(5, 300))),
    )

    held_out_df = apply_quality_rules(docs.where("doc_id % 2 = 0"), cutoffs)
    rates_df = held_out_df.groupBy("lang", "source", "certified").agg(
        F.avg((~F.col("kept")).cast("int"))
    )
    rejection_rates = {row[:3]: row[3] for row in rates_df.collect()}
    assert (
        rejection_rates["code", "1", True] == rejection_rates["rare", "1", False] == 0
    )
    assert (
        0.02 < rejection_rates[None, "1", True] < 0.1
        and rejection_rates[None, "0", True] > 0.7
    )


def test_cutoffs_and_verdicts_match_brute_force_and_bound_joint_rejection_rate(spark):
    rng, texts, quality = random.Random(6), [], []
    for i in range(2400):
        quality.append(int(i % 4 > 1))
        noise_levels = [
            rng.randint(0, 12) + 8 * (not quality[-1] and rule == i % 3 % 2)
            for rule in range(2)
        ]
        texts.append(
            f"{make_text_with_symbols(i, 3 * noise_levels[0])} {'Z' * 3 * noise_levels[1]}"
        )
    doc_scores = [
        {
            rule: ceil(
                len(re.findall(pattern, text)) / sum(map(len, words(text))) * 1000
            )
            for rule, pattern in (("capitals", "[A-Z]"), ("symbols", "#"))
        }
        for text in texts
    ]
    good, bad = (
        [doc_scores[i] for i in range(0, 2400, 2) if quality[i] == label]
        for label in (1, 0)
    )
    violations = {
        rule: [scores[rule] for scores in bad if scores[rule] == max(scores.values())]
        for rule in doc_scores[0]
    }
    round_robin = sorted(violations, key=lambda rule: -len(violations[rule])) * len(
        good
    )
    expected = {}
    for rule, n_blocks in Counter(
        round_robin[
            : reference_allowed_failures(len(good), Fraction(1, 10), Fraction(1, 20))
        ]
    ).items():
        distinct_scores = sorted(
            {scores[rule] for scores in good} | set(violations[rule])
        )
        candidates = [(low + high) // 2 for low, high in pairwise(distinct_scores)]
        feasible = [
            cutoff
            for cutoff in candidates
            if sum(scores[rule] > cutoff for scores in good) < n_blocks
        ]
        expected[rule] = max(
            feasible,
            key=lambda cutoff: (
                sum(score > cutoff for score in violations[rule]),
                cutoff,
            ),
        )

    docs = documents(spark, texts)
    labels = table(spark, list(enumerate(quality))[::2], LABELS_SCHEMA)
    cutoffs = calibrate_cutoffs(
        docs, labels, risk=RiskControl(0.1, false_rejection_cost=0)
    )
    assert cutoffs.first().cutoffs == {
        rule: cutoff / 1000 for rule, cutoff in expected.items()
    }
    verdicts = [
        row.kept
        for row in apply_quality_rules(docs, cutoffs).orderBy("doc_id").collect()
    ]
    assert verdicts == [
        all(scores[rule] <= cutoff for rule, cutoff in expected.items())
        for scores in doc_scores
    ]
    assert 0.03 < verdicts[3::4].count(False) / 600 < 0.1


def test_duplicates_and_invalid_labels_produce_no_cutoffs(spark):
    docs = documents(
        spark, [prose(0)] * 400 + [prose(i) for i in range(400)] + [corrupted_prose(0)]
    )
    labels = (
        [(i, 1) for i in range(800)]
        + [(i, 0) for i in range(401, 801)]
        + [(None, 1), (3, None), (999, 1)]
    )
    assert calibrate_cutoffs(docs, table(spark, labels, LABELS_SCHEMA)).collect() == []


def test_query_filters_low_quality_documents_without_python_udfs(spark, data):
    # Only the largest sample has enough labels for every language.
    source = str(data / "sf0.1")
    verdicts = quality_verdicts(spark, source)
    assert not re.search(
        "Python|Arrow", verdicts._jdf.queryExecution().executedPlan().toString()
    )
    labelled = verdicts.where("NOT base_failed").join(
        read_table(spark, source, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99


def test_handles_edge_case_rows(spark, odd, empty):
    cutoffs = calibrate_cutoffs(odd, table(spark, [(4, 1), (1, 0)], LABELS_SCHEMA))
    result = apply_quality_rules(odd, cutoffs).collect()
    assert Counter(row[:5] for row in result) == Counter(EDGE_CASE_ROWS)
    for row in result:
        assert tuple(row[name] for name in METRIC_COLUMNS) == measures(row.text)
        assert (row.kept, row.stratum) == (not row.base_failed, "extra")
    assert apply_quality_rules(empty, cutoffs).collect() == []
