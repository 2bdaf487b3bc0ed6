"""Detect license notices with ordered signature rules.

Running hundreds of regular expressions over every text would dominate the cost of a corpus build, so rules are
prefiltered by keyword; most texts trigger none. Rules overlap by design ("GNU Lesser General Public License" contains
"General Public License"), and overlapping matches are resolved by priority and span containment.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillcraft.llm.license_rules import RULES, Rule

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Translation table for UTF-8 bytes: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    code if _WORD.match(chr(code)) else 0x20 for code in range(256)
).lower()
_DETECTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "rule": pa.int32(),
            "label": pa.string(),
            "confidence": pa.float64(),
            **dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64()),
            "suppressed": pa.bool_(),
        }
    )
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "detections": _DETECTIONS_TYPE})


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each document's full text and add ``n_words``, ``detections``, ``licenses`` and ``license_score``.

    A word is a run of ASCII alphanumeric or non-ASCII code points. Each detection has a ``rule`` (an index into
    ``rules``), ``label``, ``confidence``, word and code point offsets (zero-based, end-exclusive) and a ``suppressed``
    flag. A detection is suppressed if it overlaps an unsuppressed one of higher priority, or is contained in one of
    equal priority. For identical spans of equal priority, the earlier rule takes precedence. ``licenses`` holds the
    sorted, distinct labels of unsuppressed detections, and ``license_score`` is their maximum confidence, or 0.

    Rows are scanned independently without a shuffle: duplicates are preserved, IDs are not used, and empty input
    produces empty output. Null and empty texts have zero words. Existing columns are preserved, unless overwritten by
    an output column of the same name.
    """

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py() or b"") for text in texts.cast(pa.binary())],
                _SCAN_RESULT_TYPE,
            )

    scanned_df = docs.withColumn("detections", scan(F.col("text").cast("string")))
    active_detections = F.filter(
        "detections.detections", lambda d: ~d["suppressed"] & d["label"].isNotNull()
    )
    return scanned_df.withColumns(
        {
            "n_words": F.col("detections.n_words"),
            "detections": F.col("detections.detections"),
            "licenses": F.sort_array(F.array_distinct(active_detections["label"])),
            "license_score": F.coalesce(
                F.array_max(active_detections["confidence"]), F.lit(0.0)
            ),
        }
    )


class LicenseScanner:
    """Match compiled rules against text, using an inverted keyword index to select candidate rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [
            re.compile(f"(?<![^ ])(?:{rule.pattern})(?![^ ])") for rule in rules
        ]
        self._gated_by = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated_by[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated_by)

    def scan(self, text: bytes) -> dict:
        """Return the word count of a UTF-8 text and its detections, sorted by position."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidates = {
            rule_id
            for keyword in self._keywords.intersection(words)
            for rule_id in self._gated_by[keyword]
        }
        matches = self._match(words, candidates) if candidates else []
        return {
            "n_words": len(words),
            "detections": self._resolve(matches, text, len(words)) if matches else [],
        }

    def _match(
        self, words: list[bytes], rule_ids: set[int]
    ) -> list[tuple[int, int, int]]:
        """Return ``(rule_id, first_word, end_word)`` for every match of the given rules."""
        normalized = b" ".join(words).decode(errors="replace")
        spans = [
            (rule_id, *match.span())
            for rule_id in rule_ids
            for match in self._patterns[rule_id].finditer(normalized)
        ]
        if not spans:
            return []
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized.encode("utf-32-le"), "<u4") == 0x20
        )
        return [
            (
                rule_id,
                space_offsets.searchsorted(start),
                space_offsets.searchsorted(end) + 1,
            )
            for rule_id, start, end in spans
        ]

    def _resolve(
        self, matches: list[tuple[int, int, int]], text: bytes, n_words: int
    ) -> list[dict]:
        word_spans = [
            word.span() for word in _WORD.finditer(text.decode(errors="replace"))
        ]
        # For each word, track the maximum priority and end offset of the unsuppressed detections that cover it.
        max_priority = np.full(n_words, -np.inf)
        max_end = np.zeros(n_words, np.int64)
        detections = []
        for rule_id, first, end in sorted(
            matches, key=lambda m: (-self._rules[m[0]].priority, m[1] - m[2], m[0])
        ):
            rule = self._rules[rule_id]
            suppressed = bool(
                max_priority[first:end].max() > rule.priority or max_end[first] >= end
            )
            if not suppressed:
                max_priority[first:end], max_end[first:end] = rule.priority, np.maximum(
                    max_end[first:end], end
                )
            span = {
                "first_word": first,
                "end_word": end,
                "start": word_spans[first][0],
                "end": word_spans[end - 1][1],
            }
            detections.append(
                {
                    "rule": rule_id,
                    "label": rule.label,
                    "confidence": rule.confidence,
                    **span,
                    "suppressed": suppressed,
                }
            )
        return sorted(detections, key=lambda d: (d["first_word"], d["rule"]))
