"""Queries that run each operator on the full tables in a source folder and return a flat report."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.llm.chat import format_conversations
from tillcraft.llm.classifier import QualityClassifier
from tillcraft.llm.collocations import mine_collocations
from tillcraft.llm.credentials import DETECTORS, find_credentials
from tillcraft.llm.extraction import extract_main_text
from tillcraft.llm.language_model import score_documents
from tillcraft.llm.license_rules import FAMILY_RULES, RULES
from tillcraft.llm.licenses import scan_licenses
from tillcraft.llm.mixing import mix_documents
from tillcraft.llm.near_copies import JaccardJoin
from tillcraft.llm.packing import pack_documents
from tillcraft.llm.quality_rules import calibrate_cutoffs, apply_quality_rules
from tillcraft.llm.settings import TRAINING_MIXTURE, default_tokenization
from tillcraft.llm.tables import read_table
from tillcraft.llm.whitening import Whitening, identity_error
from tillcraft.sources.scratch import materialize


def mixed_corpus(
    spark: SparkSession, source: str, total_tokens: int | None = None
) -> DataFrame:
    """Sample the training mixture, one row per document draw. The token budget defaults to the corpus size."""
    mixture = replace(TRAINING_MIXTURE, total_tokens=total_tokens)
    sampled = mix_documents(read_table(spark, source, "documents"), mixture)
    return sampled.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "draw"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's probability under a trigram model, holding out a fifth of the documents from training."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, source, "documents"), is_holdout)


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's licenses. The ``base`` columns cover license family matches, including suppressed ones."""
    family_rule_ids = [RULES.index(rule) for rule in FAMILY_RULES]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(family_rule_ids)
    )
    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(base_detections["label"])), ","
        ).alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union(base_detections["label"], "licenses")), ","
        ).alias("labels"),
        F.col("license_score").alias("score"),
        F.array_join("licenses", ",").alias("standing_labels"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text, with the number of lines removed by diffing and then based on markup."""
    extracted = extract_main_text(read_table(spark, source, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "shared_lines", "marked_lines"
    )


def credential_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the credential spans in each document, without their values.

    The three most common kinds are also counted and their spans hashed. Those spans cover the full match, so an
    assignment's span starts at the variable name. Other spans cover only the value.
    """
    base_kinds = ["assign", "access", "hex"]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        start = F.when(finding.kind.isin(*base_kinds), finding.match_start).otherwise(
            finding.start
        )
        rank = F.array_position(
            F.lit([detector.kind for detector in DETECTORS]), finding.kind
        )
        return F.struct(
            start,
            rank,
            F.concat_ws(":", finding.kind, start, finding.end).alias("text"),
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["text"], ","
        )

    return find_credentials(read_table(spark, source, "documents")).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda finding: finding["linked"]))
        .cast("bigint")
        .alias("n_linked"),
    )


def near_copy_components(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, source, "documents"), width=4, threshold=0.85
    ).components()


def packing_manifest(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 4096-token sequences, with a checksum instead of token ids."""
    chunks = pack_documents(
        read_table(spark, source, "documents"), default_tokenization(tokenizer_folder)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's metrics and rule results, with cutoffs certified per language on the ``labels`` table."""
    docs = read_table(spark, source, "documents")
    evaluated = apply_quality_rules(
        docs, calibrate_cutoffs(docs, read_table(spark, source, "labels"))
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules, "certified"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a classifier trained on weak labels derived from the corpus."""
    docs = read_table(spark, source, "documents")
    return QualityClassifier.fit(docs).score(docs).select("doc_id", "score", "kept")


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation in the instruction format, with the spans of its turns and training targets."""
    return format_conversations(read_table(spark, source, "conversations"))


def top_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Return the 2000 most cohesive phrases per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the word total.
    """
    ranked = mine_collocations(read_table(spark, source, "documents"))
    return ranked.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def whitened_components(spark: SparkSession, source: str) -> DataFrame:
    """Return the first eight whitened coordinates of each valid embedding, one per row, with the whitening error.

    ``deviation`` is null where it overflows 64 bits, starting at a few million rows; ``exact_deviation`` has 38 digits.
    """
    vectors = read_table(spark, source, "embeddings")
    model = Whitening.fit(vectors)
    whitened_df = materialize(model.transform(vectors).drop("embedding"))
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        F.lit(model.explained).cast("array<double>")[F.col("at")].alias("explained"),
        F.lit(identity_error(whitened_df, len(model.explained))).alias(
            "identity_error"
        ),
        F.col("deviation").alias("exact_deviation"),
    )
