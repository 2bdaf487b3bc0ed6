"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcraft.llm.arrays import lengths_to_offsets, expand_ranges, split_words

REMEMBERED_WORDS = 1_000_000

# The concatenated token ids of several texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = ".,;:!?#$%&*)"
_PROBE_TEXT = (
    " One  word's\tEND,\n\nand 12 Unbelievabilities?!\r\n\u0301 CAFÉ. (é)\x0b\x0c! "
)


@dataclass(frozen=True)
class Tokenization:
    """Tokenizer settings: the path of its JSON file, read on the driver, and the end-of-document token id.

    Set ``word_by_word`` if the tokenizer is case-insensitive, drops whitespace, and never merges across whitespace or
    from letters into punctuation. Each distinct word is then encoded once, giving the same ids several times faster.
    """

    path: str
    end_id: int
    word_by_word: bool = False


class Encoder:
    """A per-task tokenizer built from ``tokenizer_json``, with a bounded cache of word encodings.

    It avoids the library's batch functions, whose threads would only compete with the executor's other tasks.
    """

    def __init__(self, tokenizer_json: str, settings: Tokenization):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._settings = settings
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._forget()
        if settings.word_by_word and self._by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() != self._ids_of(_PROBE_TEXT):
            raise ValueError(
                "this tokenizer tells case or white space apart, so it cannot work word by word"
            )

    def documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated little-endian 32-bit token ids, with an end id after each text, and text offsets."""
        if self._settings.word_by_word:
            ids, lengths = self._by_word(texts)
        else:
            ids, lengths = _flatten_encodings(
                self._ids_of(text.as_py()) for text in texts
            )
        return np.insert(
            ids, np.cumsum(lengths), self._settings.end_id
        ), lengths_to_offsets(lengths + 1)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_word(self, word: str) -> list[int]:
        # Skip normalization and pre-tokenization for a-z words: they change nothing and cost more than the BPE merges.
        if word.isascii() and word.isalpha() and word.islower():
            return [token.id for token in self._model.tokenize(word)]
        return self._ids_of(word)

    def _by_word(self, texts: pa.Array) -> Encoded:
        return _encode_by_word(
            texts, lambda words: _encode_by_word(_normalize_words(words), self._recall)
        )

    def _recall(self, words: pa.Array) -> Encoded:
        """Return the cached encodings of distinct words, first encoding and caching any misses."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[
            pc.index_in(self._known, words).fill_null(len(words)).to_numpy()
        ] = np.arange(len(self._known))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        ids, lengths = _flatten_encodings(
            map(self._ids_of_word, words.take(misses).to_numpy(zero_copy_only=False))
        )
        self._known = pa.concat_arrays([self._known, words.take(misses)])
        self._ids, self._lengths = np.append(self._ids, ids), np.append(
            self._lengths, lengths
        )
        return _take_encodings((self._ids, self._lengths), cache_indices[:-1])

    def _forget(self) -> None:
        self._known, (self._ids, self._lengths) = pa.array(
            [], pa.string()
        ), _flatten_encodings([])


def _flatten_encodings(encodings: Iterable[list[int]]) -> Encoded:
    ids, lengths = [], []
    for text_ids in encodings:
        ids += text_ids
        lengths.append(len(text_ids))
    return np.array(ids, "<u4"), np.array(lengths, np.int64)


def _take_encodings(encoded: Encoded, indices: np.ndarray) -> Encoded:
    ids, lengths = encoded
    selected_lengths = lengths[indices]
    return (
        ids[expand_ranges(lengths_to_offsets(lengths)[indices], selected_lengths)],
        selected_lengths,
    )


def _encode_by_word(texts: pa.Array, encode: Callable[[pa.Array], Encoded]) -> Encoded:
    """Encode texts by calling ``encode`` on their distinct words."""
    words, n_words = split_words(texts)
    ids, lengths = _take_encodings(
        encode(words.dictionary.cast(pa.string())), words.indices.to_numpy()
    )
    return ids, np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(n_words)])


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase alphabetic words and split off trailing punctuation, so "Word," reuses the cache entry for "word"."""
    lowercased = pc.ascii_lower(words)
    separated = pc.binary_join_element_wise(
        pc.ascii_rtrim(lowercased, _TRAILING_PUNCTUATION),
        pc.utf8_ltrim(lowercased, _LETTERS),
        " ",
    )
    return pc.if_else(
        pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"),
        separated,
        words,
    )
