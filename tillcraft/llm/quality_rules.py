"""Quality rules with cutoffs certified on labelled documents, implemented with built-in Spark functions only.

A rule rejects a document whose metric, a ratio from 0 to 1, exceeds a cutoff. Sorted by the rules' metrics, the n good
documents of a labelled holdout split the population of good documents into n + 1 statistically equivalent blocks. If
the rules together reject k blocks, the probability that they reject more than a fraction p of the population is the
binomial tail P(B(n, p) < k), regardless of the metrics and their correlation (Wald, 1943; Tukey, 1947).
:func:`calibrate_cutoffs` finds the largest admissible k for each stratum, with a Bonferroni correction across strata,
and allocates these blocks to the rules. Any looser cutoff preserves the guarantee, so the bad documents are used to
select the most effective one.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from math import log, log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.llm.columns import (
    WORD_PATTERN,
    count_matches,
    evaluate_once,
    let,
    share,
    text_or_empty,
    unnest_columns,
    tokenize_words,
    nest_columns,
)
from tillcraft.operators.joins import lookup
from tillcraft.sources.scratch import materialize, materialize_with_count

# Thresholds for the fixed rules, which apply regardless of the labels.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The calibrated rules, each a ratio of two `text_metrics` fields.
RULES: Mapping[str, Callable[[Column], Column]] = {
    "symbols": lambda m: share(m["n_symbols"], m["word_chars"]),
    "capitals": lambda m: share(m["n_capitals"], m["word_chars"]),
    "duplicate_lines": lambda m: share(m["n_dup_lines"], m["n_lines"]),
    "repeated_passages": lambda m: share(m["n_repeat_words"], m["n_words"]),
    "stutter": lambda m: share(m["n_stutters"], m["n_words"]),
}
# Cutoffs are multiples of 1 / HISTOGRAM_RESOLUTION, so a stratum's histogram stays small for any number of labels.
HISTOGRAM_RESOLUTION = 1000
MAX_BROADCAST_LABELS = 1_000_000

_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class RiskControl:
    """Risk bounds for calibration: with probability ``confidence``, the combined rules reject at most a fraction
    ``max_false_rejection`` of the good documents in every stratum.

    The guarantee covers documents that pass the fixed rules and come from the same distribution as the labelled ones.
    A stratum with too few labels to certify a cutoff uses the fixed rules only. When choosing among certified cutoffs,
    rejecting one good document costs as much as accepting ``false_rejection_cost`` bad ones.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    false_rejection_cost: float = 5.0

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and confidence from 0.5 to below 1"
            )


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskControl = RiskControl(),
) -> DataFrame:
    """Compute the cutoffs for :func:`apply_quality_rules` from labelled documents.

    ``labels`` has a ``doc_id`` and a ``quality`` of 1 (good) or 0 (bad).

    Returns one row per ``stratum`` with enough labels: ``n_good``, the number of ``blocks`` its rules may reject, and
    ``cutoffs``, a map from each useful rule to its highest passing ratio. Blocks are allocated round-robin to the rules
    that bad documents violate, most violated first. A rule with b blocks may reject b - 1 good labelled documents.

    Null labels, labels without an id or a matching document, and conflicting labels are ignored. Duplicate texts count
    once, as they are not independent samples. Null is treated as a regular stratum. With no labels the result is empty.
    """
    histogram = materialize(_build_label_histogram(docs, labels, stratum))
    stratum_sizes = histogram.groupBy("stratum").agg(
        (F.sum("good") / len(RULES)).cast("bigint").alias("n_good")
    )
    stratum_sizes, n_strata = materialize_with_count(stratum_sizes)
    alpha = (1 - risk.confidence) / max(n_strata, 1)
    blocks = allowed_failures(F.col("n_good"), risk.max_false_rejection, alpha) + 1
    eligible_strata = stratum_sizes.withColumn("blocks", blocks).where("blocks > 0")

    # Allocate blocks using only the bad documents. Using the good ones here would invalidate them for certification.
    violations = (
        histogram.where("step > 0 AND bad > 0")
        .groupBy("stratum", "rule")
        .agg(F.sum("bad").alias("breaches"))
    )
    stratum_window = Window.partitionBy("stratum")
    rule_rank = F.row_number().over(stratum_window.orderBy(F.desc("breaches"), "rule"))
    n_rules = F.count("*").over(stratum_window)
    rule_budgets = violations.join(eligible_strata, "stratum").withColumn(
        "allowed", F.floor((F.col("blocks") - rule_rank) / n_rules)
    )

    # Each non-empty bin yields a candidate cutoff midway between it and the next lower non-empty bin.
    descending_bin_window = Window.partitionBy("stratum", "rule").orderBy(
        F.desc("step")
    )
    candidates = histogram.join(rule_budgets, ["stratum", "rule"]).withColumns(
        {
            "cutoff": F.floor(
                (F.col("step") + F.lead("step").over(descending_bin_window)) / 2
            )
            / HISTOGRAM_RESOLUTION,
            "wronged": F.sum("good").over(descending_bin_window),
            "gain": F.sum(
                F.col("bad") - risk.false_rejection_cost * F.col("good")
            ).over(descending_bin_window),
        }
    )
    certified = candidates.where("wronged <= allowed AND gain > 0")
    best_cutoffs = certified.groupBy("stratum", "rule").agg(
        F.max(F.struct("gain", "cutoff"))["cutoff"].alias("cutoff")
    )
    cutoff_maps = best_cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    return materialize(
        eligible_strata.join(cutoff_maps, "stratum", "left").withColumn(
            "stratum", F.col("stratum.value")
        )
    )


def apply_quality_rules(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add the :func:`text_metrics` fields and the rule results to each document.

    ``base_failed`` is true if a fixed rule failed, ``failed_rules`` lists the calibrated rules that failed, and
    ``kept`` is true if all rules passed. ``certified`` is true if the document's stratum had enough labels for any
    calibrated rule. A metric equal to its cutoff passes.

    Rows are evaluated independently, on full texts of any length, so duplicates are preserved, ids are not used and
    empty input gives empty output. A null text is treated as empty and fails the minimum word count. Other columns are
    preserved unless an added column has the same name.
    """
    stratum_cutoffs = cutoffs.select(
        _stratum_key("stratum").alias("stratum"), "blocks", "cutoffs"
    )
    df = lookup(
        nest_columns(docs, stratum=_stratum_key(stratum)), stratum_cutoffs, "stratum"
    )
    df = df.select(
        "*", evaluate_once(text_metrics(text_or_empty("row.text"))).alias("measures")
    )

    metrics = F.col("measures")
    cutoff_bins = {
        name: F.round(F.col("cutoffs")[name] * HISTOGRAM_RESOLUTION) for name in RULES
    }
    failures = [
        F.when(_histogram_bin(rule(metrics)) > cutoff_bins[name], name)
        for name, rule in RULES.items()
    ]
    failed_rules = F.array_compact(F.array(*failures))
    result_cols = {
        "base_failed": fails_fixed_rules(metrics),
        "failed_rules": failed_rules,
        "certified": F.col("blocks").isNotNull(),
        "kept": ~fails_fixed_rules(metrics) & (F.size(failed_rules) == 0),
    }
    return unnest_columns(
        df,
        {
            **{name: metrics[name] for name in df.schema["measures"].dataType.names},
            **result_cols,
        },
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, with words split on ASCII whitespace.

    The fields are ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters in ``#*$%&|<>``;
    ``n_capitals``; ``n_lines``, lines containing a word; ``n_dup_lines``, those that duplicate an earlier line;
    ``n_stutters``, words equal to the previous word; and ``n_repeat_words``, words covered by a repeated 8-gram.
    """

    def build_metrics(words: Column, hashes: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(text, r"[#*$%&|<>]"),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_stutters": count_consecutive_repeats(hashes),
            "n_repeat_words": F.when(
                F.size(words) > _REPEAT_WINDOW, _count_repeated_words(hashes)
            ).otherwise(0),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_from_words(words: Column) -> Column:
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return let(
            word_hashes,
            lambda hashes: let(
                non_blank_lines, lambda lines: build_metrics(words, hashes, lines)
            ),
        )

    return let(tokenize_words(text), compute_from_words)


def fails_fixed_rules(metrics: Column) -> Column:
    """Return whether a document has too few words or too high a proportion of repeated passages."""
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def count_consecutive_repeats(words: Column) -> Column:
    """Count the array elements that equal the previous element."""
    return let(
        words,
        lambda arr: F.size(F.filter(arr, lambda word, i: word == F.get(arr, i - 1))),
    )


def allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the maximum failures in ``trials`` that still show a true rate below ``rate`` at significance ``alpha``.

    This is the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none. The tail is summed term
    by term in log space to avoid both approximation and underflow.
    """

    def make_state(log_pmf: Column, log_cdf: Column, allowed: Column) -> Column:
        return F.struct(
            log_pmf.alias("term"),
            log_cdf.alias("tail"),
            allowed.cast("bigint").alias("allowed"),
        )

    def update_state(acc: Column, failures: Column) -> Column:
        log_pmf = (
            acc["term"]
            + F.log((trials - failures) / (failures + 1))
            + (log(rate) - log1p(-rate))
        )
        log_cdf = acc["tail"] + F.log1p(F.exp(log_pmf - acc["tail"]))
        return make_state(
            log_pmf,
            log_cdf,
            F.when(acc["tail"] <= log(alpha), failures).otherwise(acc["allowed"]),
        )

    log_pmf_zero = trials * log1p(-rate)
    failure_counts = F.sequence(F.lit(0), F.floor(trials * rate))
    return F.aggregate(
        failure_counts, make_state(log_pmf_zero, log_pmf_zero, F.lit(-1)), update_state
    )["allowed"]


def _count_repeated_words(hashes: Column) -> Column:
    def double_ngram_width(ngrams: Column, width: int) -> Column:
        def hash_pairs(short_ngrams: Column) -> Column:
            prefixes = F.slice(short_ngrams, 1, F.size(short_ngrams) - width)
            return F.transform(
                prefixes, lambda prefix, i: F.xxhash64(prefix, short_ngrams[i + width])
            )

        return let(ngrams, hash_pairs)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda acc, n_words: acc + n_words
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(
                let(F.sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )

    return let(reduce(double_ngram_width, (1, 2, 4), hashes), count_from_ngrams)


def _histogram_bin(value: Column) -> Column:
    return F.ceil(value * HISTOGRAM_RESOLUTION)


def _stratum_key(name: str) -> Column:
    """Wrap the stratum in a struct to make it a null-safe join key."""
    return F.struct(F.col(name).cast("string").alias("value"))


def _build_label_histogram(
    docs: DataFrame, labels: DataFrame, stratum: str
) -> DataFrame:
    """Count the ``good`` and ``bad`` labelled texts by ``stratum``, ``rule`` and histogram bin (``step``)."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    )
    doc_labels, n_labels = materialize_with_count(doc_labels)
    texts = docs.select(
        "doc_id", _stratum_key(stratum).alias("stratum"), text_or_empty().alias("text")
    )
    labelled = texts.join(
        F.broadcast(doc_labels) if n_labels <= MAX_BROADCAST_LABELS else doc_labels,
        "doc_id",
    )

    metrics = F.col("measures")
    rule_bins = [
        F.struct(F.lit(name).alias("rule"), _histogram_bin(rule(metrics)).alias("step"))
        for name, rule in RULES.items()
    ]
    with_metrics = labelled.select(
        "*", evaluate_once(text_metrics(F.col("text"))).alias("measures")
    )
    deduplicated = (
        with_metrics.where(~fails_fixed_rules(metrics))
        .groupBy("stratum", F.xxhash64("text"), F.array(*rule_bins).alias("steps"))
        .agg(F.min("worst").alias("worst"), F.max("best").alias("best"))
        .where("worst = best")
    )
    max_bin = F.array_max(F.col("steps")["step"]).alias("highest")
    # Count a bad document only for its highest-scoring rule, so no rule is tightened for what another already catches.
    exploded = deduplicated.select("stratum", "best", max_bin, F.inline("steps")).where(
        "best = 1 OR step = highest"
    )
    return exploded.groupBy("stratum", "rule", "step").agg(
        F.count_if(F.col("best") == 1).alias("good"),
        F.count_if(F.col("best") == 0).alias("bad"),
    )
