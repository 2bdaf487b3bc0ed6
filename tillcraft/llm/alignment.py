"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975), using bit vectors (Crochemore et al., 2001)."""

from collections.abc import Sequence

import numpy as np

from tillcraft.llm.arrays import lengths_to_offsets


def longest_common_subsequence(
    sequence: Sequence[int], other: Sequence[int]
) -> list[int]:
    """Return the ascending indices in ``sequence`` of a longest common subsequence with ``other``."""
    common_values = set(sequence).intersection(other)
    indices = [i for i, value in enumerate(sequence) if value in common_values]
    left = [sequence[i] for i in indices]
    right = [value for value in other if value in common_values]
    if left == right:
        return indices
    return [indices[i] for i in _align(np.array(left), np.array(right), 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    if not len(left) or not len(right):
        return []
    if len(left) == 1:
        return [offset] if left[0] in right else []
    if np.array_equal(left, right):
        return list(range(offset, offset + len(left)))
    mid = len(left) // 2
    split = np.argmax(
        _lengths(left[:mid], right) + _lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    return _align(left[:mid], right[:split], offset) + _align(
        left[mid:], right[split:], offset + mid
    )


def _lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    # Bit i of `row_bits` is set if extending the prefix with `right[i]` does not increase the LCS length.
    mask = row_bits = (1 << len(right)) - 1
    for value in left:
        matches = row_bits & int.from_bytes(
            np.packbits(right == value, bitorder="little").tobytes(), "little"
        )
        row_bits = ((row_bits + matches) | (row_bits - matches)) & mask
    increments = np.frombuffer(
        (row_bits ^ mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return lengths_to_offsets(
        np.unpackbits(increments, count=len(right), bitorder="little")
    )
