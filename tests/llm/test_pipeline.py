from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    corrupted_prose,
    prose,
    table,
    with_conflicting_columns,
    words,
)
from tillcraft.llm.settings import default_tokenization
from tillcraft.sources.scratch import materialize

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (i, prose(i, 400), ("en", "de")[i % 2], f"src{i % 7}", 0)
        for i in range(100, 500)
    ]
    corrupted = [(i, corrupted_prose(i), "en", "src0", 0) for i in range(500, 540)]
    duplicates = [
        (600, prose(100, 400), "en", "src0", 0),
        (601, prose(101, 400) + " Indeed.", "de", "src1", 0),
    ]
    secret_row = (
        700,
        f"{prose(700)} password=madeup123",
        "fr",
        "src1",
        0,
    )  # Fake credential for testing
    labels = [(row[0], int(row in clean), 0) for row in clean + corrupted[:20]]
    table(spark, labels, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))

    docs, stage_outputs = (
        table(
            spark,
            clean + corrupted + duplicates + [secret_row] + EDGE_CASE_ROWS,
            DOCUMENTS_SCHEMA,
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), str(tmp_path)))
        stage_outputs.append(Counter(map(tuple, docs.collect())))
    filtered, deduplicated, redacted, mixed, _ = stage_outputs

    valid_edge_cases = [row for row in EDGE_CASE_ROWS if len(words(row[1])) >= 20]
    assert filtered == Counter(clean + duplicates + [secret_row] + valid_edge_cases)
    assert deduplicated == Counter({*clean, secret_row, *valid_edge_cases})
    redacted_text = f"{prose(700)} password=[REDACTED]"
    assert redacted == Counter(
        {
            *clean,
            (700, redacted_text, "fr", "src1", len(redacted_text)),
            *valid_edge_cases,
        }
    )
    sampled_words, available_words = (
        sum(len(words(row[1])) for row in rows) for rows in (mixed, redacted)
    )
    assert mixed < redacted and sampled_words >= round(0.8 * available_words)

    tokenizer = Tokenizer.from_file(default_tokenization().path)
    expected = Counter(
        token
        for row in mixed
        for token in [*tokenizer.encode(row[1], add_special_tokens=False).ids, 2]
    )
    assert (
        Counter(
            token
            for piece in docs.collect()
            for token in np.frombuffer(piece.ids, "<u4").tolist()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.drop_near_copies, set(EDGE_CASE_ROWS)),
        (corpus_pipeline.redact_secrets, EDGE_CASE_ROWS),
    ],
    ids=["near copies", "secrets"],
)
def test_downstream_stage_handles_unfiltered_rows(spark, odd, stage, expected):
    assert Counter(map(tuple, stage(spark, odd, "").collect())) == Counter(expected)


def test_mixing_and_packing_handle_unfiltered_rows(spark, odd):
    mixed = Counter(map(tuple, corpus_pipeline.mix_sources(spark, odd, "").collect()))
    small_leaf_rows = [
        row for row in EDGE_CASE_ROWS if row[3] != "books" and row[2:4] != (None, None)
    ]
    assert Counter(small_leaf_rows) <= mixed <= Counter(EDGE_CASE_ROWS)
    first_pieces = (
        corpus_pipeline.pack_sequences(spark, odd, "").where("start = 0").collect()
    )
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {
        piece.doc_tokens for piece in first_pieces if piece.doc_id in (1, 2, 3)
    } == {1}


def test_empty_corpus_produces_no_sequences(spark, empty, tmp_path):
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
