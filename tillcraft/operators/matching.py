"""Fuzzy matching of phrases to dimension members, using equi-joins on blocking keys to avoid a cross join."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.functions.text import normalized_forms
from tillcraft.operators.joins import lookup
from tillcraft.operators.stacking import first_true_condition, union_by_name
from tillcraft.sources.scratch import materialize

MATCH_SCORES = {
    "exact": Decimal("1.00"),
    "typo": Decimal("0.95"),
    "folded": Decimal("0.90"),
}


def match_phrases(terms: DataFrame, members: DataFrame) -> DataFrame:
    """Match ``terms`` (term_sk, text) to distinct ``members`` (attribute, member), returning all matches.

    Each match has the first applicable ``method`` and its ``score``: ``exact``; ``typo`` (edit distance of 1);
    ``folded`` (equal ignoring accents); ``tokens`` (the member contains all of the term's words).
    """
    terms = _prepare_match_side(terms, "text", ["term_sk"], "term")
    members = _prepare_match_side(members, "member", ["attribute", "member"], "known")

    term_text = F.col("term.canonical")
    member_text = F.col("known.canonical")
    method = first_true_condition(
        {
            "exact": term_text == member_text,
            "typo": F.levenshtein(term_text, member_text, threshold=1) == 1,
            "folded": (F.col("term.folded") == F.col("known.folded"))
            & (F.col("term.folded") != ""),
            "tokens": F.size(
                F.array_except(_distinct_words("term"), _distinct_words("known"))
            )
            == 0,
        }
    )
    score = F.coalesce(
        *[
            F.when(F.col("method") == name, F.lit(value))
            for name, value in MATCH_SCORES.items()
        ]
    )
    return (
        union_by_name(
            [
                _spelling_candidates(terms, members),
                _rarest_word_candidates(terms, members),
            ]
        )
        .select(
            "term.term_sk", "known.attribute", "known.member", method.alias("method")
        )
        .dropna(subset="method")
        .distinct()
        .withColumn("score", score.cast("decimal(3,2)"))
    )


def find_mentions(terms: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find the word n-grams in ``terms`` (term_sk, text) that match an ``alias``, with one row per mention and target.

    All other columns of ``aliases`` identify the target, either a master data row or a plain value such as a channel
    or status. Each mention has a 1-based ``first_word`` and a ``word_count``. Its ``method`` is ``exact`` (ignoring
    case and Unicode form) or else ``folded`` (ignoring accents), and it is ``ambiguous`` if it has multiple targets.
    Each word only generates n-grams as long as the aliases that start with it, so cost is linear in phrase length.
    """
    target_cols = [name for name in aliases.columns if name != "alias"]
    mention_cols = ["term_sk", "first_word", "word_count"]
    normalized_aliases = (
        _prepare_match_side(aliases, "alias", target_cols, "known")
        .select("known.*")
        .distinct()
    )
    tokens = F.split("folded", " ")
    normalized_aliases = normalized_aliases.withColumn("word_count", F.size(tokens))
    alias_lengths = normalized_aliases.select(
        tokens[0].alias("word"), "word_count"
    ).distinct()

    normalized_terms = _prepare_match_side(terms, "text", ["term_sk"], "term").select(
        "term.*"
    )
    words = normalized_terms.select(
        "term_sk", F.posexplode(tokens).alias("before", "word")
    )
    span_starts = lookup(words, alias_lengths, "word", "inner").withColumn(
        "first_word", F.col("before") + 1
    )
    spans = span_starts.groupBy("term_sk").agg(
        F.collect_list(F.struct("first_word", "word_count")).alias("spans")
    )
    ngrams = normalized_terms.withColumns(
        {form: F.split(form, " ") for form in ("canonical", "folded")}
    ).join(spans, "term_sk")
    ngram_texts = [
        F.array_join(F.slice(form, "first_word", "word_count"), " ")
        for form in ("canonical", "folded")
    ]
    ngrams = ngrams.select("term_sk", "canonical", "folded", F.inline("spans")).select(
        *mention_cols, *ngram_texts
    )

    is_exact = F.col("typed") == F.col("canonical")
    matches = lookup(
        ngrams.toDF(*mention_cols, "typed", "folded"),
        normalized_aliases,
        ["folded", "word_count"],
        "inner",
    )
    matches = matches.where(is_exact | (F.col("folded") != ""))
    mentions = matches.groupBy(*mention_cols, *target_cols).agg(
        first_true_condition({"exact": F.bool_or(is_exact)}, "folded").alias("method")
    )
    return lookup(
        mentions,
        mentions.groupBy(mention_cols).agg((F.count("*") > 1).alias("ambiguous")),
        mention_cols,
    )


def _prepare_match_side(
    df: DataFrame, text_col: str, id_cols: list[str], side: str
) -> DataFrame:
    """Pack the IDs and normalized forms of non-empty texts into a struct named ``side``.

    Each side is materialized separately so that a small one can be broadcast.
    """
    normalized = materialize(
        df.withColumn("forms", normalized_forms(text_col)).select(*id_cols, "forms.*")
    )
    return normalized.where(F.col("canonical") != "").select(F.struct("*").alias(side))


def _spelling_candidates(terms: DataFrame, members: DataFrame) -> DataFrame:
    """Return candidate pairs that are equal after accent folding, or after deleting one character from either or both.

    A substitution must be at the same position in both texts, so nearly every candidate is a true match.
    """
    term_keys = _blocking_keys(terms, "term", members, "known")
    return term_keys.join(
        _blocking_keys(members, "known", terms, "term"), "signature"
    ).select("term", "known")


def _blocking_keys(
    df: DataFrame, side: str, other_df: DataFrame, other_side: str
) -> DataFrame:
    """Generate the blocking keys for one side of the join.

    Deletion variants are only generated for texts whose length is within one character of a text in ``other_df``.
    """
    text = F.col(f"{side}.canonical")
    other_length = F.length(f"{other_side}.canonical")
    lengths = other_df.select(
        F.explode(F.sequence(other_length - 1, other_length + 1)).alias("length")
    ).distinct()
    candidates = lookup(
        df.withColumn("length", F.length(text)), lengths, "length", "left_semi"
    )

    deletion_pos = F.col("cut")
    variant = F.concat(
        F.substr(text, F.lit(1), deletion_pos - 1), F.substr(text, deletion_pos + 1)
    )
    deletion_keys = F.array(
        F.xxhash64(deletion_pos, variant),
        F.xxhash64(F.lit(f"{side} is longer"), variant),
    )
    full_text_keys = F.array(
        F.xxhash64(f"{side}.folded"), F.xxhash64(F.lit(f"{other_side} is longer"), text)
    )
    deletions = candidates.select(
        side, F.explode(F.sequence(F.lit(1), "length")).alias("cut")
    )
    return union_by_name(
        [
            df.select(side, F.explode(full_text_keys).alias("signature")),
            deletions.select(side, F.explode(deletion_keys).alias("signature")),
        ]
    )


def _rarest_word_candidates(terms: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each term with the members that contain its rarest word, avoiding join fan-out on common words."""
    member_words = members.withColumn("word", F.explode(_distinct_words("known")))
    frequencies = member_words.groupBy("word").count()
    term_words = lookup(
        terms.withColumn("word", F.explode(_distinct_words("term"))),
        frequencies,
        "word",
    )
    rarest_words = term_words.groupBy("term").agg(
        F.min(F.struct("count", "word"))["word"].alias("word")
    )
    return lookup(member_words, rarest_words, "word", "inner").select("term", "known")


def _distinct_words(side: str) -> Column:
    return F.array_distinct(F.split(f"{side}.canonical", " "))
