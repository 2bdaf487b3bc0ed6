"""Score documents with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every order.
The reliability of an estimate depends on its context count, so mixture weights are fitted separately for each
context-frequency bucket. They are learned by expectation-maximisation (EM) on leave-one-out counts: each training
document is predicted from the counts of all other training documents.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.arrays import extend_hash, numbered, lengths_to_offsets, run_starts
from tillcraft.llm.blocks import Block, BlockedCorpus
from tillcraft.llm.tables import interim_tables
from tillcraft.sources.scratch import materialize

MAX_ORDER = 4
EM_STEPS = 100

# Counts and probabilities are binned by log2. This is the exclusive upper bound on the bin index.
_LOG2_BINS = 64
# Sentinel hashes for the start-of-document and end-of-document tokens.
_START, _END = np.uint64(1), np.uint64(2)
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, unseen_score double"
)


@dataclass(frozen=True)
class TrainingStats:
    """Total token count and vocabulary size of the training documents."""

    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame, held_out: Column | None = None, order: int = 3
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. All training n-grams are
    counted, without pruning. Returns one row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under an add-half unigram model),
    ``score`` (under the interpolated model) and ``perplexity``. Out-of-vocabulary words share one extra vocabulary
    entry. A training document's own n-grams are part of the model, so its score is only comparable with those of other
    training documents. ``unseen_score`` and ``unseen_perplexity`` exclude each document's own counts, so the same
    threshold works for both training and held-out documents.

    Null text is treated as empty and contains only the end token. A null ``held_out`` is treated as false. IDs are
    passed through and may be null or duplicated; duplicate rows are each counted. With no training documents, every
    score is 0. Texts are never truncated, empty input produces empty output, and other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    input_df = docs.select(
        F.col("doc_id").cast("bigint"), held_out.alias("held_out"), "text"
    )
    with interim_tables(docs.sparkSession) as store:
        corpus = BlockedCorpus(input_df, ["doc_id", "held_out"], store)
        counts = [
            corpus.count(partial(_count_ngrams, length))
            for length in range(1, order + 1)
        ]
        training = TrainingStats(
            *[
                size or 0
                for size in counts[0].agg(F.sum("total"), F.sum("n_keys")).first()
            ]
        )
        weights = learn_weights(corpus, counts, training)
        scores_df = materialize(
            corpus.map(counts, partial(_score_block, training, weights), _SCORES_SCHEMA)
        )
    score_cols = {"perplexity": "score", "unseen_perplexity": "unseen_score"}
    return scores_df.withColumns(
        {
            name: F.pow(10, -F.col(score) / F.col("n_tokens"))
            for name, score in score_cols.items()
        }
    )


def learn_weights(
    corpus: BlockedCorpus, counts: list[DataFrame], training: TrainingStats
) -> np.ndarray:
    """Learn the mixture weights: one row per bucket, holding the uniform weight followed by one weight per order.

    Held-out tokens whose estimates fall in the same log2 bins are aggregated into a cell, represented by its token
    count and mean estimates. This bounds the number of cells per bucket and requires only one pass over the corpus,
    regardless of the number of EM iterations.
    """
    order = len(counts)
    sum_cols = ["tokens", *[f"estimate_{length}" for length in range(order + 1)]]
    schema = ", ".join(
        ["bucket bigint", "cell bigint", *[f"{name} double" for name in sum_cols]]
    )
    cells_df = corpus.map(counts, partial(_aggregate_held_out_cells, training), schema)
    cells_df = cells_df.groupBy("bucket", "cell").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    fitted_df = cells_df.groupBy("bucket").applyInArrow(
        _fit_bucket, "bucket bigint, weights array<double>"
    )

    component_mask = (
        np.arange(order + 1)
        <= np.arange((order + 1) * _LOG2_BINS)[:, None] // _LOG2_BINS
    )
    weights = component_mask / component_mask.sum(axis=1, keepdims=True)
    for bucket, bucket_weights in fitted_df.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def fit_mixture_weights(estimates: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM. ``estimates`` has a row per component and a column per count in ``tokens``.

    Each component gets a pseudocount of one, so that no weight, and hence no probability, is ever 0.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(EM_STEPS):
        expected_counts = weights * (estimates @ (tokens / (weights @ estimates))) + 1
        weights = expected_counts / expected_counts.sum()
    return weights


class _BlockTokens:
    """The flattened token sequence of a block's documents, including end tokens."""

    def __init__(self, block: Block):
        self.lengths = block.lengths + 1
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.hashes = np.insert(block.words, np.cumsum(block.lengths), _END)
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.trains = ~block.tags.field("held_out").to_numpy(zero_copy_only=False)[
            self.document
        ]

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes and, for each token, the index of the n-gram ending at that token."""
        keys = self.hashes
        for _ in range(length - 1):
            keys = extend_hash(self.previous(keys, _START), self.hashes)
        return numbered(keys)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def count_in_document(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return, for each token, the count of its n-gram within the same document."""
        sorted_keys = np.sort(ngram_ids << 32 | np.arange(len(ngram_ids)))
        token_idx = sorted_keys & 0xFFFFFFFF
        run_lengths = np.diff(
            run_starts(sorted_keys - token_idx + self.document[token_idx]),
            append=len(token_idx),
        )
        counts = np.empty_like(token_idx)
        counts[token_idx] = np.repeat(run_lengths, run_lengths)
        return counts

    def sum_by_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, self.starts)


def _count_ngrams(length: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    tokens = _BlockTokens(block)
    keys, ngram_ids = tokens.ngrams(length)
    return keys, np.bincount(ngram_ids[tokens.trains], minlength=len(keys))


def _estimate_probabilities(
    tokens: _BlockTokens,
    counts: list[np.ndarray],
    total_tokens: np.ndarray,
    n_docs: int,
    vocabulary: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each token's bucket and probability estimates from the ``counts`` of the n-grams ending at it.

    The bucket encodes the highest order with an observed context and the log2 bin of that context's count.
    """
    context_counts = [
        total_tokens,
        *[tokens.previous(lower_order, n_docs) for lower_order in counts[:-1]],
    ]
    bucket = np.zeros(len(total_tokens), np.int64)
    estimates = [np.full(len(total_tokens), 1 / (vocabulary + 1))]
    for length, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        np.maximum(
            bucket,
            (context_count > 0) * np.int32(length * _LOG2_BINS)
            + np.frexp(context_count)[1],
            out=bucket,
        )
        estimates.append(count / np.maximum(context_count, 1))
    return bucket, estimates


def _leave_one_out_estimates(
    training: TrainingStats,
    tokens: _BlockTokens,
    ngram_ids: Iterable[np.ndarray],
    totals: list[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Apply :func:`_estimate_probabilities` to training tokens, excluding each document's own counts."""
    other_counts = [
        order_totals[ids] - tokens.count_in_document(ids)
        for ids, order_totals in zip(ngram_ids, totals)
    ]
    n_other_tokens = training.tokens - tokens.lengths[tokens.document]
    n_other_docs = other_counts[0][
        -1
    ]  # The last token is an end token, which occurs once per document
    return _estimate_probabilities(
        tokens, other_counts, n_other_tokens, n_other_docs, training.vocabulary
    )


def _aggregate_held_out_cells(
    training: TrainingStats, block: Block, totals: list[np.ndarray]
) -> pa.Table:
    tokens = _BlockTokens(block)
    ngram_ids = (tokens.ngrams(length + 1)[1] for length in range(len(totals)))
    bucket, estimates = _leave_one_out_estimates(training, tokens, ngram_ids, totals)

    cell_keys, estimates = bucket[tokens.trains], [
        estimate[tokens.trains] for estimate in estimates
    ]
    for estimate in estimates[1:]:
        cell_keys *= _LOG2_BINS
        cell_keys += (estimate > 0) * (2 - np.frexp(estimate)[1])
    cells, cell_idx = np.unique(cell_keys, return_inverse=True)
    columns = {
        "tokens": np.ones(len(cell_idx)),
        **{f"estimate_{i}": values for i, values in enumerate(estimates)},
    }
    sums = {
        name: np.bincount(cell_idx, values).astype(float)
        for name, values in columns.items()
    }
    return pa.table(
        {"bucket": cells // _LOG2_BINS ** len(totals), "cell": cells, **sums}
    )


def _fit_bucket(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by("cell")
    bucket = cells["bucket"][0].as_py()
    token_counts = cells["tokens"].to_numpy()
    sums = np.array(
        [
            cells[f"estimate_{length}"].to_numpy()
            for length in range(bucket // _LOG2_BINS + 1)
        ]
    )
    return pa.table(
        {
            "bucket": [bucket],
            "weights": [fit_mixture_weights(sums / token_counts, token_counts)],
        }
    )


def _score_block(
    training: TrainingStats, weights: np.ndarray, block: Block, totals: list[np.ndarray]
) -> pa.Table:
    tokens = _BlockTokens(block)
    ngram_ids = [tokens.ngrams(length + 1)[1] for length in range(len(totals))]
    counts = [order_totals[ids] for ids, order_totals in zip(ngram_ids, totals)]
    n_docs = counts[0][
        -1
    ]  # The last token is an end token, which occurs once per document

    def interpolate(bucket: np.ndarray, estimates: list[np.ndarray]) -> np.ndarray:
        return sum(
            weight[bucket] * estimate for weight, estimate in zip(weights.T, estimates)
        )

    probs = interpolate(
        *_estimate_probabilities(
            tokens,
            counts,
            np.full(len(counts[0]), training.tokens),
            n_docs,
            training.vocabulary,
        )
    )
    unseen_probs = np.where(
        tokens.trains,
        interpolate(*_leave_one_out_estimates(training, tokens, ngram_ids, totals)),
        probs,
    )
    base_probs = (counts[0] + 0.5) / (training.tokens + 0.5 * (training.vocabulary + 1))
    return pa.table(
        {
            "doc_id": block.tags.field("doc_id"),
            "held_out": block.tags.field("held_out"),
            "n_tokens": tokens.lengths,
            "n_known": tokens.sum_by_document(np.sign(counts[0])),
            "train_tokens": np.full(len(tokens.lengths), training.tokens),
            "base_score": tokens.sum_by_document(np.log10(base_probs)),
            "score": tokens.sum_by_document(np.log10(probs)),
            "unseen_score": tokens.sum_by_document(np.log10(unseen_probs)),
        }
    )
