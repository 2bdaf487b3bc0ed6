import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tillcraft.llm import tokens
from tillcraft.llm.packing import (
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tillcraft.llm.queries import packing_manifest
from tillcraft.llm.settings import default_tokenization
from tillcraft.llm.tables import read_table
from tillcraft.llm.tokens import Encoder


@pytest.fixture(scope="module")
def tokenization():
    return default_tokenization()


@pytest.fixture(scope="module")
def encode(tokenization):
    tokenizer = Tokenizer.from_file(tokenization.path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder(tokenization):
    return Encoder(Path(tokenization.path).read_text(encoding="utf-8"), tokenization)


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_best_fit_picks_tightest_window_and_evicts_fullest():
    pieces = [
        Piece(i, 0, length, length, b"") for i, length in enumerate([5, 7, 2, 6, 4, 10])
    ]
    windows = [
        ([piece.length for piece in window], is_leftover)
        for window, is_leftover in pack_best_fit(pieces, 10, 2, 1)
    ]
    assert windows == [([7, 2], False), ([6, 4], False), ([10], False), ([5], True)]


EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c\x85\xa0.,!)'sAJÉßµªΣİ7\u0301\u030c",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()).map("".join),
        min_size=1,
    )
)
def test_word_by_word_encoding_matches_tokenizer(encoder, encode, texts):
    ids, offsets = encoder.documents(pa.array(texts))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        encode(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_encoding(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    for seed in range(5):
        assert encoder.documents(pa.array([prose(seed)]))[0].tolist() == encode(
            prose(seed)
        )


def test_whitespace_sensitive_tokenizer_requires_full_text_encoding(tokenization):
    tokenizer_json = (
        Path(tokenization.path)
        .with_name("byte_bpe_50k.json")
        .read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="white space"):
        Encoder(tokenizer_json, tokenization)
    ids, _ = Encoder(
        tokenizer_json, replace(tokenization, word_by_word=False)
    ).documents(pa.array(["a  b\nc"]))
    assert Tokenizer.from_str(tokenizer_json).decode(ids[:-1].tolist()) == "a  b\nc"


def test_manifest_packs_every_token_once_with_low_padding(spark, small, encode):
    ids = {
        row.doc_id: encode(row.text)
        for row in read_table(spark, small, "documents").collect()
    }
    pieces = packing_manifest(spark, small).orderBy("start").collect()
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    lengths = sequence_lengths(pieces)
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in ids.items()
    }
    assert max(lengths.values()) == 4096 and packed_counts.total() > 0.99 * 4096 * len(
        lengths
    )


def test_merges_leftovers_across_partitions(spark, tokenization, encode):
    pieces = pack_documents(
        documents(spark, ["a b c"] * 6, partitions=6), tokenization, capacity=12
    )
    sequences = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.offsets)
        for row in assemble_sequences(pieces).collect()
    ]
    assert sequences == [(encode("a b c") * 3, [0, 4, 8])] * 2


def test_splits_documents_that_cannot_share_a_sequence_to_limit_padding(
    spark, tokenization, encode
):
    texts = [" ".join(str((i + j) % 10) for j in range(59)) for i in range(50)]
    pieces = pack_documents(
        documents(spark, texts), tokenization, capacity=100, open_windows=4
    ).collect()
    assert sorted(sequence_lengths(pieces).values()) == [100] * 30
    for doc_id, text in enumerate(texts):
        doc_pieces = sorted(
            (piece.start, piece.ids) for piece in pieces if piece.doc_id == doc_id
        )
        assert np.frombuffer(
            b"".join(ids for _, ids in doc_pieces), "<u4"
        ).tolist() == encode(text)


def test_packs_all_tokens_of_edge_case_rows(odd, empty, tokenization, encode):
    pieces = pack_documents(
        odd, tokenization, capacity=500, open_windows=2, max_padding=1
    ).collect()
    encoded = [(row[0], encode(row[1])) for row in EDGE_CASE_ROWS]
    expected = [
        (doc_id, i, tuple(ids[i : i + 500]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), 500)
    ]
    assert Counter(
        (piece.doc_id, piece.start, tuple(np.frombuffer(piece.ids, "<u4")))
        for piece in pieces
    ) == Counter(expected)
    assert max(sequence_lengths(pieces).values()) == 500
    assert pack_documents(empty, tokenization).collect() == []
