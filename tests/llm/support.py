"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that operators add to their output or use internally.
CONFLICTING_COLUMNS = (
    "row tags block node leaf tokens draw epoch domain measures stratum cutoffs kept n_words findings detections "
    "signature score terms features identity digest host start _key_hash a.b"
).split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_FUNCTION_WORDS = "the of and to a in is that it for".split()


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text) if lower else text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of random pseudowords and English function words."""
    rng, sentences = random.Random(seed), []
    for _ in range(n_words // 10):
        pseudowords = [
            "".join(rng.choices("ba ne ki lo su ra mi to".split(), k=rng.randint(2, 4)))
            for _ in range(7)
        ]
        sentence = pseudowords + rng.sample(_FUNCTION_WORDS, 3)
        rng.shuffle(sentence)
        sentences.append(" ".join(sentence).capitalize() + ".")
    return " ".join(sentences)


def corrupted_prose(seed: int) -> str:
    """Generate prose with one of four kinds of corruption, selected by the seed."""
    clean_words = prose(seed).split()
    return [
        " ".join(word + "###" for word in clean_words),
        " ".join(word.upper() + "!!" for word in clean_words),
        " | ".join(word for word in clean_words if len(word) > 4),
        " ".join(word for word in clean_words[:12] for _ in range(6)),
    ][seed % 4]


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame of English documents from a single source, with ids starting at 0."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA, partitions)


def table(
    spark: SparkSession, rows: list[tuple], schema: str, partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, None, 0),
    (3, " \t\n\x0b\x0c\r", "en", "web", 6),
    (None, prose(1), "en", None, None),
    (None, prose(2), None, "web", None),
    (4, prose(3), "en", "web", 1),
    (4, prose(3), "en", "web", 1),
    (4, prose(4), "de", "web", 1),
    (5, "ÉCOLE École école K İ 🙂 é\x00end ", "fr", "web", 1),
    (-(2**62), prose(5, 60_000), "en", "books", 1),
    (2**62, "x" * 50_000, "en", "books", 1),
]
