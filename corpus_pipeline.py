"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory of the corpus tables. All stages but the last return exactly the ``documents`` columns and drop any others.
Every stage returns an empty table for empty input, and texts of any length are processed without truncation.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.llm.credentials import redact_credentials
from tillcraft.llm.mixing import mix_documents
from tillcraft.llm.near_copies import JaccardJoin
from tillcraft.llm.packing import pack_documents
from tillcraft.llm.quality_rules import calibrate_cutoffs, apply_quality_rules
from tillcraft.llm.settings import TRAINING_MIXTURE, default_tokenization
from tillcraft.llm.tables import COLUMNS, read_table
from tillcraft.sources.scratch import materialize

DOCUMENT_COLUMNS = COLUMNS["documents"]
# Limit to one epoch so that mixing does not reintroduce duplicates after deduplication.
MIXTURE = replace(TRAINING_MIXTURE, max_epochs=1, corpus_share=0.8)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, using cutoffs calibrated per language on the ``labels`` table.

    Null and empty texts are dropped. Nulls in other columns are allowed, and duplicate rows get the same result.
    """
    cutoffs = calibrate_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, cutoffs).where("kept").select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Null ids sort last, and duplicate rows are reduced to one. Texts without words never count as duplicates.
    """
    return JaccardJoin(docs.select(*DOCUMENT_COLUMNS)).representatives()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials and recompute ``n_chars`` where the text changed. All rows and nulls are preserved."""
    n_chars = F.when(F.size("findings") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        redact_credentials(docs)
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, according to the target mixture weights.

    Null languages and sources are sampled like any other value, null texts count as zero words, and duplicate rows
    are kept or dropped together.
    """
    return mix_documents(docs, MIXTURE).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into 4096-token sequences. Return one row per chunk with its token ids and checksum.

    A null or empty text yields only the end-of-text token, and duplicate rows are each packed separately.
    """
    return pack_documents(docs, default_tokenization()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
