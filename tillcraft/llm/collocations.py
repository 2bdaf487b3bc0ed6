"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Only the longest n-gram windows are counted: each word plus lead columns holding the following words, null-padded at
the end of the text segment. Every occurrence of a shorter phrase is the prefix of exactly one such window, so a single
``ROLLUP`` over the columns yields the counts of all shorter phrases, of single words and of the whole stratum.

Most windows in a corpus occur only once and would dominate the shuffle. A frequent phrase cannot contain a rare bigram,
so windows are also null-padded from the first rare bigram onward. This pruning does not affect any reported count.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.functions.hashing import bucket
from tillcraft.llm.columns import lower_ascii, text_or_empty
from tillcraft.llm.tables import interim_tables
from tillcraft.operators.joins import lookup
from tillcraft.operators.ranking import top_per_group
from tillcraft.sources.scratch import materialize, materialize_with_count

UNKNOWN_STRATUM = "und"
# Bits per frequent bigram in the hash filter, which is capped at 16 MB. Beyond the cap, false positives increase.
FILTER_BITS_PER_PAIR = 64
MAX_FILTER_WORDS = 1 << 21
# Phrases are first ranked within this many salt buckets, so that no single task sorts an entire stratum.
HOT_KEY_SALTS = 256

_SEGMENT_DELIMITER = r"[.,;:!?\x0A-\x0D]"


def mine_collocations(
    docs: DataFrame,
    stratum: str = "lang",
    max_words: int = 5,
    min_count: int = 100,
    absorb_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` phrases per ``stratum`` with 2 to ``max_words`` words and at least ``min_count`` occurrences.

    Splitting a ``phrase`` that occurs ``count`` times gives two parts with a ``left_count`` and a ``right_count``. Its
    ``score`` is 1000 * count * ``total`` / (left_count * right_count), computed exactly and rounded down, at the
    lowest-scoring split (the first on a tie); ``total`` is the stratum's word count. A phrase is excluded if a longer
    frequent phrase containing it accounts for at least ``absorb_percent`` of its occurrences. ``rank`` starts at 1 and
    orders by score descending, then count descending, then the phrase's bytes.

    See :func:`phrase_counts` for counting rules and edge cases. A stratum with no frequent phrases produces no rows.
    """
    if max_words < 2 or min_count < 1 or not 0 < absorb_percent <= 100:
        raise ValueError(
            "max_words must be at least 2, min_count at least 1 and absorb_percent from 1 to 100"
        )
    counts = phrase_counts(docs, stratum, max_words, min_count)
    splits = materialize(_score_splits(counts))

    min_split = F.min(F.struct("score", "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    scored = (
        splits.groupBy("stratum", "phrase", "count", "total")
        .agg(min_split)
        .select("*", "weakest.*")
    )
    # Counts never increase as a phrase grows, so checking prefixes and suffixes finds every absorbed phrase.
    absorbed = [
        F.when(
            100 * F.col("count") >= absorb_percent * F.col(f"{side}_count"), F.col(side)
        )
        for side in ("left", "right")
    ]
    absorbed = splits.select(
        "stratum", F.explode(F.array_compact(F.array(*absorbed))).alias("phrase")
    ).distinct()
    candidates = scored.join(absorbed, ["stratum", "phrase"], "left_anti").withColumn(
        "heat", bucket(HOT_KEY_SALTS, "", "phrase")
    )

    order = F.desc("score"), F.desc("count"), "phrase"
    ranked = top_per_group(
        top_per_group(candidates, ["stratum", "heat"], order, top),
        ["stratum"],
        order,
        top,
        "rank",
    )
    metric_cols = "count", "left_count", "right_count", "total", "score"
    return ranked.select(
        "stratum", F.col("rank").cast("bigint"), "phrase", *metric_cols
    )


def phrase_counts(
    docs: DataFrame, stratum: str = "lang", max_words: int = 5, min_count: int = 100
) -> DataFrame:
    """Return the exact ``count`` per ``stratum`` of each frequent ``phrase`` of up to ``max_words`` words.

    A phrase is frequent if it occurs at least ``min_count`` times. A-Z are lowercased. Words are split on spaces and
    tabs, and phrases never cross a line break or any of ``.,;:!?``. Overlapping occurrences are all counted. The empty
    phrase, with ``n_words`` 0, holds the total word count.

    Null text is treated as empty and a null stratum as ``und``. Texts are never truncated, duplicate rows are each
    counted, empty input returns no rows, and no other columns are read.
    """
    stratum_col = F.coalesce(
        F.col(stratum).cast("string"), F.lit(UNKNOWN_STRATUM)
    ).alias("stratum")
    text = F.replace(lower_ascii(text_or_empty()), F.lit("\t"), F.lit(" "))
    segments = docs.select(
        stratum_col, F.explode(F.split(text, _SEGMENT_DELIMITER)).alias("piece")
    )
    segments = segments.select(
        "stratum", F.array_remove(F.split("piece", " "), "").alias("words")
    )
    # With a non-outer posexplode, Spark would split each segment a second time just to check that it is non-empty.
    tokens = segments.select(
        "*", F.posexplode_outer("words").alias("at", "word")
    ).where("at IS NOT NULL")
    leads = [
        F.col("word"),
        *[F.get("words", F.col("at") + offset) for offset in range(1, max_words)],
    ]
    word_cols = [f"word_{offset}" for offset in range(max_words)]

    with interim_tables(docs.sparkSession):
        bigram_counts = (
            tokens.where(leads[1].isNotNull())
            .groupBy(F.xxhash64("stratum", *leads[:2]).alias("hash"))
            .count()
        )
        bigram_filter = _HashFilter(
            bigram_counts.where(F.col("count") >= min_count).select("hash")
        )
        windows = tokens.withColumn(word_cols[0], leads[0])
        for prev_name, name, lead in zip(word_cols, word_cols[1:], leads[1:]):
            has_bigram = F.col(prev_name).isNotNull() & lead.isNotNull()
            bigram_hash = F.when(has_bigram, F.xxhash64("stratum", prev_name, lead))
            windows = windows.withColumn("pair", bigram_hash).withColumn(
                name, F.when(bigram_filter.may_hold(F.col("pair")), lead)
            )

        # The grouping ID distinguishes nulls introduced by the rollup from null padding.
        n_words = reduce(
            add, [F.col(name).isNotNull().cast("int") for name in word_cols]
        )
        rollup = (
            windows.groupBy("stratum", *word_cols).count().rollup("stratum", *word_cols)
        )
        rollup = rollup.agg(
            F.sum("count").alias("count"),
            (max_words - F.bit_count(F.grouping_id())).alias("n_words"),
        )
        frequent = rollup.where(
            (F.col("n_words") == n_words) & (F.col("count") >= min_count)
        )
        return materialize(
            frequent.select(
                "stratum",
                F.concat_ws(" ", *word_cols).alias("phrase"),
                "n_words",
                "count",
            )
        )


class _HashFilter:
    """A size-bounded, single-hash Bloom filter over a table of hashes. False positives are possible."""

    def __init__(self, hashes: DataFrame):
        hashes, count = materialize_with_count(hashes)
        self._size = min(count * FILTER_BITS_PER_PAIR // 64 + 1, MAX_FILTER_WORDS)
        bit_masks = hashes.select(self._word(F.col("hash")), self._bit(F.col("hash")))
        words = (
            hashes.sparkSession.range(self._size)
            .withColumn("bits", F.lit(0))
            .union(bit_masks)
        )
        words = words.groupBy("id").agg(F.bit_or("bits").alias("bits"))
        self._bitmap = materialize(
            words.agg(
                F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"].alias(
                    "all"
                )
            )
        )

    def may_hold(self, value: Column) -> Column:
        """Test whether the hash may be in the filter. False means it is definitely absent."""
        return (
            F.get(self._bitmap.scalar(), self._word(value).cast("int")).bitwiseAND(
                self._bit(value)
            )
            != 0
        )

    def _word(self, value: Column) -> Column:
        return F.shiftrightunsigned(value, 6) % self._size

    @staticmethod
    def _bit(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
        )


def _score_splits(counts: DataFrame) -> DataFrame:
    """Return one row per split position (``cut``) of each phrase, with its score and both parts with their counts."""
    split_pos = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut")
    splits = counts.where("n_words > 1").select("*", split_pos)
    for side, word_offset in {
        "left": F.col("cut"),
        "right": F.col("cut") - F.col("n_words"),
    }.items():
        splits = splits.withColumn(
            side,
            F.call_function(
                "substring_index", F.col("phrase"), F.lit(" "), word_offset
            ),
        )
        side_counts = counts.select(
            "stratum",
            F.col("phrase").alias(side),
            F.col("count").alias(f"{side}_count"),
        )
        splits = lookup(splits, side_counts, ["stratum", side], "inner")
    splits = lookup(
        splits,
        counts.where("n_words = 0").select("stratum", F.col("count").alias("total")),
        "stratum",
    )

    joint_count, left_count = (
        F.col(name).cast("decimal(38,0)") for name in ("count", "left_count")
    )
    score = F.call_function(
        "div", 1000 * joint_count * F.col("total"), left_count * F.col("right_count")
    )
    return splits.withColumn("score", score)
