"""Prefix filtering with k-wise signatures (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

With tokens sorted by ascending frequency, two similar sets must share a token in their prefixes. A single frequent
token is not selective, so frequent tokens form signatures only in combinations of k, and the prefix is extended to
compensate: a set must lack n - k + 1 of n combinable tokens to share no combination. The prefix ends as soon as sharing
no signature would require more missing tokens than the threshold allows. There are no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

_SIGNATURE_SPACE = 2**63


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter for a Jaccard ``threshold``.

    ``class_limits`` are the frequencies above which tokens form signatures in pairs, triples and so on.
    """

    threshold: Fraction
    class_limits: Sequence[int]

    def least_overlap(self, size):
        """Return the minimum overlap between a set of ``size`` tokens and a similar set. Accepts scalars and arrays."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def similar(self, overlap, size, other_size):
        """Check whether two sets meet the threshold, using exact integer arithmetic on scalars, arrays or columns."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def signatures(
        self, tokens: np.ndarray, frequencies: np.ndarray, size: int
    ) -> list[int]:
        """Return the signatures of a set of ``size`` tokens, given only its ``tokens`` that occur in other sets."""
        order = np.lexsort((tokens, frequencies))
        arities = np.searchsorted(self.class_limits, frequencies[order]) + 1
        tokens_and_arities = tokens[order].tolist(), arities.tolist()
        min_overlap = self.least_overlap(size)
        # A pair is matched using the group count of its smaller set, so generate signatures for every power-of-two
        # size bucket that a smaller similar set could fall into.
        group_counts = {
            self._groups(1 << exponent)
            for exponent in range(min_overlap.bit_length() - 1, size.bit_length())
        }
        return list(
            {
                signature
                for n_groups in group_counts
                for signature in _generate_signatures(
                    *tokens_and_arities, n_groups, len(tokens) - min_overlap
                )
            }
        )

    def _groups(self, size: int) -> int:
        """Return the number of hash groups per frequency class. Tokens are only combined within a group.

        The count grows with the prefix length, which keeps the number of signatures linear in the set size, but is
        capped so that the extended prefix fits in the set. Very small sets get no groups and use single-token
        signatures.
        """
        min_overlap = self.least_overlap(size)
        extension_per_group = sum(range(len(self.class_limits) + 1))
        return min(
            (size - min_overlap + 1) // 2,
            (min_overlap - 1) // max(extension_per_group, 1),
        )


def _generate_signatures(
    tokens: list[int], arities: list[int], n_groups: int, allowed_misses: int
) -> Iterator[int]:
    tokens_by_group = defaultdict(list)
    for token, arity in zip(tokens, arities):
        if allowed_misses < 0:
            return
        if arity == 1 or not n_groups:
            yield token % _SIGNATURE_SPACE
            allowed_misses -= 1
        else:
            group = tokens_by_group[arity, token % n_groups]
            for other_tokens in combinations(group, arity - 1):
                yield sum(other_tokens, token) % _SIGNATURE_SPACE
            group.append(token)
            allowed_misses -= len(group) >= arity
