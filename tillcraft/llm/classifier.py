"""A weakly supervised quality classifier that needs no hand labels (Dawid and Skene, 1979; Ratner et al., 2016).

Heuristic labeling functions vote "good" or "bad" on a document, or abstain. Each is wrong on some kinds of text.
Expectation-maximization estimates their accuracies from how they agree and disagree across the corpus, along with the
probability that each document is good. These soft labels train a logistic regression on hashed words and word shapes,
whose margin is added to the log odds of the votes. During training, about half of each text's votes are masked, so the
hashed features learn to supply the missing signal. They decide the score when the labeling functions abstain or
conflict, while low-quality text of a kind unseen in training has no known features and is scored by the votes.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.arrays import lengths_to_offsets
from tillcraft.llm.columns import (
    count_matches,
    evaluate_once,
    let,
    share,
    text_or_empty,
    unnest_columns,
    tokenize_words,
    nest_columns,
)
from tillcraft.llm.quality_rules import count_consecutive_repeats
from tillcraft.sources.scratch import materialize, materialize_with_count

GOOD, ABSTAIN, BAD = 1, 0, -1
# The driver collects one row per vote combination, so at most 3 ** MAX_LABELING_FUNCTIONS rows.
MAX_LABELING_FUNCTIONS = 12
EM_STEPS = 200
# The regression is fitted on shards of about this many texts, and their weights are averaged (Mann et al., 2009).
TEXTS_PER_SHARD = 4000
GRADIENT_STEPS = 200
L2_PENALTY = 1e-5

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = (
    "the of and to a in is that it for der die und den von zu das mit ist de la le et les des en un du el que y los se"
).split()


@dataclass(frozen=True)
class LabelingFunction:
    """Votes by comparing a ``measure`` of a text and its words with the inclusive ``bad`` and ``good`` thresholds."""

    measure: Callable[[Column, Column], Column]
    bad: float
    good: float

    def vote(self, text: Column, words: Column) -> Column:
        """Return ``GOOD`` or ``BAD``, or ``ABSTAIN`` if the measure is null or between the thresholds."""
        normalized = (self.measure(text, words) - self.bad) / (self.good - self.bad)
        return let(
            normalized,
            lambda x: F.when(x >= 1, GOOD).when(x <= 0, BAD).otherwise(ABSTAIN),
        )


def _matches_per_word(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: share(count_matches(text, pattern), F.size(words))


def _lexical_diversity(_: Column, words: Column) -> Column:
    """Return Herdan's C, which is far less sensitive to text length than the type-token ratio."""
    return F.try_divide(F.log(F.size(F.array_distinct(words))), F.log(F.size(words)))


def _function_word_score(_: Column, words: Column) -> Column:
    return F.size(F.array_intersect(words, F.lit(_FUNCTION_WORDS))) / F.greatest(
        F.log(F.size(words)), F.lit(1)
    )


LABELING_FUNCTIONS: Mapping[str, LabelingFunction] = {
    "symbols": LabelingFunction(_matches_per_word(r"[#*$%&|<>]+"), bad=0.2, good=0.03),
    "capitals": LabelingFunction(_matches_per_word(r"\p{Lu}{2,}"), bad=0.4, good=0.05),
    "odd_marks": LabelingFunction(
        _matches_per_word(r"[!-&(-+/:-@\[-`{-~]+"), bad=0.3, good=0.1
    ),
    "stutter": LabelingFunction(
        lambda _, words: share(count_consecutive_repeats(words), F.size(words)),
        bad=0.3,
        good=0.05,
    ),
    "variety": LabelingFunction(_lexical_diversity, bad=0.75, good=0.85),
    "function_words": LabelingFunction(_function_word_score, bad=0.5, good=1.2),
    "sentences": LabelingFunction(
        _matches_per_word(r"[.?!](?<=\p{Ll}.)\s\p{Lu}\p{Ll}"), bad=0.005, good=0.03
    ),
    "length": LabelingFunction(lambda _, words: F.size(words), bad=3, good=20),
}


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each labeling function's accuracy on good and bad documents."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, doc_counts: np.ndarray) -> "LabelModel":
        """Fit the model by EM from ``votes``, one combination per row, and the ``doc_counts`` of those combinations.

        Initialization assumes that documents with at least two bad votes are bad. A weak prior that labeling functions
        are better than chance prevents label switching.
        """
        good_votes = votes == GOOD
        bad_votes = votes == BAD
        p_good = np.where(bad_votes.sum(axis=1) >= 2, 0.1, 0.9)
        for _ in range(EM_STEPS):
            expected_good = doc_counts * p_good
            expected_bad = doc_counts * (1 - p_good)
            model = cls(
                (expected_good.sum() + 2) / (doc_counts.sum() + 3),
                (expected_good @ good_votes + 2)
                / (expected_good @ (good_votes | bad_votes) + 3),
                (expected_bad @ bad_votes + 2)
                / (expected_bad @ (good_votes | bad_votes) + 3),
            )
            bias, good_weights, bad_weights = model._log_odds()
            p_good = 1 / (
                1 + np.exp(-bias - good_votes @ good_weights - bad_votes @ bad_weights)
            )
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        return 1 / (1 + F.exp(-self.log_odds(votes)))

    def log_odds(self, votes: Column) -> Column:
        """Return the log odds of :meth:`posterior`, which are linear in the votes."""
        total, good_weights, bad_weights = self._log_odds()
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            total += (
                F.when(votes[i] == GOOD, good_weight)
                .when(votes[i] == BAD, bad_weight)
                .otherwise(0)
            )
        return total

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and the log-likelihood ratios of each labeling function's good and bad votes."""
        good_accuracy = self.accuracy_on_good
        bad_accuracy = self.accuracy_on_bad
        bias = float(np.log(self.prior / (1 - self.prior)))
        return (
            bias,
            np.log(good_accuracy / (1 - bad_accuracy)),
            np.log((1 - good_accuracy) / bad_accuracy),
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Labeling functions, their ``label_model``, and the regression ``weights`` and ``intercept`` trained on its labels."""

    labellers: Mapping[str, LabelingFunction]
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labeling_functions: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
        training_texts: int = 20_000,
        n_features: int = 1 << 16,
    ) -> "QualityClassifier":
        """Fit the label model on all documents, then the regression on at most ``training_texts`` labeled texts.

        The sample consists of the distinct texts with the smallest hashes, so it is deterministic and deduplicated.
        Null texts and texts without words get no votes and are excluded from training. Only ``text`` is read.
        """
        if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there must be from 1 to {MAX_LABELING_FUNCTIONS} labellers"
            )
        texts = docs.select(text_or_empty().alias("text")).withColumn(
            "draw", F.xxhash64("text")
        )
        votes_df = texts.select(
            "draw",
            evaluate_once(
                apply_labeling_functions(F.col("text"), labeling_functions)
            ).alias("votes"),
        )
        votes_df = materialize(
            votes_df.where(F.exists("votes", lambda vote: vote != ABSTAIN))
        )
        combinations = sorted(votes_df.groupBy("votes").count().collect())
        votes = np.array([row["votes"] for row in combinations]).reshape(
            -1, len(labeling_functions)
        )
        label_model = LabelModel.fit(
            votes, np.array([row["count"] for row in combinations])
        )

        masked_votes = F.transform(
            "votes", lambda vote, i: vote * F.bit_get(F.xxhash64("draw"), i)
        )
        targets = label_model.posterior(F.col("votes")).alias("good"), let(
            masked_votes, label_model.log_odds
        ).alias("offset")
        sample = votes_df.distinct().select("draw", *targets)
        sample, n_texts = materialize_with_count(
            sample.orderBy("draw").limit(training_texts)
        )
        if not n_texts:
            return cls(labeling_functions, label_model, np.zeros(n_features), 0.0)
        labeled_df = _with_features(texts.join(F.broadcast(sample), "draw"), n_features)
        examples = labeled_df.select(
            "draw", "good", "offset", F.unwrap_udt("features").alias("sparse")
        )
        examples = examples.dropDuplicates(["draw"])
        shard = F.pmod("draw", F.lit(n_texts // TEXTS_PER_SHARD + 1)).alias("shard")

        def fit_shard(shard_examples: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "weights": [
                        _fit_logistic_regression(
                            shard_examples.sort_by("draw"), n_features
                        )
                    ]
                }
            )

        shards = examples.select(
            shard, "draw", "good", "offset", "sparse.indices", "sparse.values"
        ).groupBy("shard")
        shard_weights = shards.applyInArrow(fit_shard, "weights array<double>").select(
            F.posexplode("weights")
        )
        mean_weights = (
            shard_weights.groupBy("pos")
            .agg(F.avg("col").alias("weight"))
            .toArrow()
            .sort_by("pos")["weight"]
            .to_numpy()
        )
        return cls(
            labeling_functions, label_model, mean_weights[:-1], float(mean_weights[-1])
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that the full text is good, and ``kept``, true if it is at least ``threshold``.

        Rows are scored independently without a shuffle, so duplicates are preserved, IDs are ignored and empty input
        produces no rows. Null texts and texts without words score 0; if there was no training data, all others score
        0.5. Other columns pass through, except that existing ``score`` and ``kept`` columns are replaced.
        """
        scaler = ElementwiseProduct(
            scalingVec=self.weights, inputCol="features", outputCol="weighted"
        )
        rows = scaler.transform(
            _with_features(nest_columns(docs, text=text_or_empty()), len(self.weights))
        )
        margin = F.aggregate(
            F.unwrap_udt("weighted")["values"],
            F.lit(self.intercept),
            lambda acc, x: acc + x,
        )
        if self.weights.any():
            margin += let(
                apply_labeling_functions(F.col("text"), self.labellers),
                self.label_model.log_odds,
            )
        probability = 1 / (1 + F.exp(-margin))
        has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
        rows = rows.select(
            "row",
            evaluate_once(F.when(has_words, probability).otherwise(0.0)).alias("score"),
        )
        return unnest_columns(
            rows, {"score": F.col("score"), "kept": F.col("score") >= threshold}
        )


def apply_labeling_functions(
    text: Column,
    labeling_functions: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
) -> Column:
    """Return an array with each labeling function's vote on ``text``, which must not be null."""

    def compute_votes(words: Column) -> Column:
        has_words = F.size(words) > 0
        return F.array(
            *[
                F.when(has_words, lf.vote(text, words)).otherwise(ABSTAIN)
                for lf in labeling_functions.values()
            ]
        )

    return let(tokenize_words(text), compute_votes)


def _fit_logistic_regression(examples: pa.Table, n_features: int) -> np.ndarray:
    """Fit the soft labels by Nesterov accelerated gradient descent and return the weights followed by the intercept."""
    soft_labels = examples["good"].to_numpy()
    sizes = pc.list_value_length(examples["indices"]).to_numpy()
    indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("indices", "values")
    )
    indices = indices.astype(np.intp)
    starts = lengths_to_offsets(sizes)[:-1]
    offset = examples["offset"].to_numpy()
    weights = lookahead = np.zeros(n_features + 1)
    for step in range(GRADIENT_STEPS):
        margin = (
            np.add.reduceat(lookahead[indices] * values, starts)
            + lookahead[-1]
            + offset
        )
        error = (1 / (1 + np.exp(-margin)) - soft_labels) / len(soft_labels)
        gradient = np.append(
            np.bincount(indices, np.repeat(error, sizes) * values, n_features),
            error.sum(),
        )
        # Unit-norm features and an intercept bound the curvature of the loss by 1/2, so a step size of 2 is safe.
        weights, prev_weights = (
            lookahead - 2 * (gradient + L2_PENALTY * lookahead),
            weights,
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _with_features(df: DataFrame, n_features: int) -> DataFrame:
    """Hash each text's words, uppercase runs, punctuation runs and consecutive repeats into L2-normalized ``features``."""
    text = F.col("text")

    def extract_terms(words: Column) -> Column:
        # These names contain a space, so they cannot collide with real words.
        shape_counts = {
            "a word": F.size(words),
            "in capitals": count_matches(text, r"\p{Lu}{2,}"),
            "said again": count_consecutive_repeats(words),
        }
        shape_terms = [
            F.array_repeat(F.lit(name), count.cast("int"))
            for name, count in shape_counts.items()
        ]
        return F.concat(
            words, F.regexp_extract_all(text, F.lit(r"\p{Punct}+"), 0), *shape_terms
        )

    terms_df = df.withColumn("terms", let(tokenize_words(text), extract_terms))
    counts_df = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=n_features
    ).transform(terms_df)
    return (
        Normalizer(inputCol="counts", outputCol="features")
        .transform(counts_df)
        .drop("terms", "counts")
    )
