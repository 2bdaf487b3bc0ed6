"""Detect and redact credentials by linking their parts, using only built-in Spark functions.

A credential often has several parts: an access identifier, the secret itself and an endpoint. Some are unambiguous on
their own. Others, such as a username or a random-looking string, are common in ordinary text and only matter next to a
complementary part. These weak candidates are reported only if an interval join finds a complementary part in the same
scope (a paragraph). Scopes never span documents, so the join is a sort-and-sweep within each row: it needs no shuffle
and takes O(n log n) for n candidates instead of comparing all pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.columns import (
    evaluate_once,
    let,
    scan,
    text_or_empty,
    unnest_columns,
    nest_columns,
)

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects one kind of credential part.

    ``pattern`` is a Java regex with a single capture group, which captures the part and must end the match. Matches are
    leftmost and non-overlapping; parts shorter than ``min_length`` are dropped. ``cues`` is an optional prefilter:
    every match must contain one of these substrings, and texts containing none are skipped.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    min_length: int = 1
    cues: tuple[str, ...] = ()


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_CUES = (":", "=")
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_UNQUOTED_CHAR = r"[A-Za-z0-9+/_.=-]"
# Matches a full assigned value: up to its closing quote, or otherwise up to whitespace, a quote or the next setting.
_VALUE = r"""((?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|(?:[^\s"',;]++|[,;](?![\s"']|\w++\x20*[:=]|\z))++)"""
_VALUE_TERMINATOR = r"""(?:[\s"']|\z|[,;](?:[\s"']|\w++\x20*[:=]|\z))"""
_NOT_MASKED = r"(?!\[[A-Z]++\])"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}({_UNQUOTED_CHAR}+)",
        min_length=6,
        cues=_ASSIGNMENT_CUES,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]+)", min_length=20, cues=("AKIA",)),
    Detector("hex", SECRET, r"([0-9a-f]{24,})"),
    # Captures the full value when "assign" matches only a prefix of it.
    Detector(
        "assign_whole",
        SECRET,
        rf"""{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}(?:(?<=["'])(?={_UNQUOTED_CHAR}{{6,}}+\x20)|(?={_UNQUOTED_CHAR}{{6,}}+(?!{_VALUE_TERMINATOR}))){_VALUE}""",
        cues=_ASSIGNMENT_CUES,
    ),
    Detector(
        "service_token",
        SECRET,
        rf"{_LEFT_BOUNDARY}((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{{20,}})",
        cues=("_", "-", "AIza"),
    ),
    Detector(
        "web_token",
        SECRET,
        r"(?<![\w-])(eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,})",
        cues=("eyJ",),
    ),
    Detector(
        "private_key",
        SECRET,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----\s*+"
        r"((?:\s*+(?:[\w+/=\\:,.()]++|-(?!----)))++)(?=\s*+-----END)",
        cues=("PRIVATE KEY",),
    ),
    Detector("url_password", SECRET, r"://[^\s:/@]++:([^\s/@]++)(?=@)", cues=("://",)),
    Detector(
        "loose_secret",
        SECRET,
        rf"(?:{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}(?!{_UNQUOTED_CHAR}{{6}})"
        rf"|{_LEFT_BOUNDARY}(?i:pass|pwd|pw|passphrase|pin|key|accountkey|auth|credentials?){_ASSIGNMENT_OPERATOR}){_NOT_MASKED}{_VALUE}",
        weak=True,
        min_length=4,
        cues=_ASSIGNMENT_CUES,
    ),
    Detector(
        "random_string",
        SECRET,
        r"(?<![\w+/.~-])(?=[\w+/-]{20})(?=[\w+/-]*\d)(?=[\w+/-]*[A-Z])(?=[\w+/-]*[a-z])([\w+/-]++={0,2})",
        weak=True,
    ),
    Detector(
        "session_access",
        IDENTIFIER,
        rf"{_LEFT_BOUNDARY}(ASIA[A-Z0-9]{{16}})(?![A-Z0-9])",
        weak=True,
        cues=("ASIA",),
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"{_LEFT_BOUNDARY}(?i:(?:user|account)(?:[_ ]?(?:name|id))?|login|uid|(?:client|app|key|tenant)[_ ]?id){_ASSIGNMENT_OPERATOR}"
        r"([\w.@+-]{3,})",
        weak=True,
        cues=_ASSIGNMENT_CUES,
    ),
    Detector(
        "url_user",
        IDENTIFIER,
        r"://([^\s:/@]++)(?=(?::[^\s/@]*+)?@)",
        weak=True,
        cues=("://",),
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"{_LEFT_BOUNDARY}(?i:host(?:name)?|server|endpoint|base_?url){_ASSIGNMENT_OPERATOR}([\w.:/-]{{4,}})",
        weak=True,
        cues=_ASSIGNMENT_CUES,
    ),
    Detector(
        "service_url",
        ENDPOINT,
        r"(?:(?:postgres(?:ql)?|mysql|sqlserver|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|smtps?|ldaps?|s3a?)://"
        r"|https?://(?=[^\s/@]++@|(?:api|auth|login|vault|s3)[.-]))(?:[^\s/@]++@)?([\w.-]+(?::\d+)?)",
        weak=True,
        cues=("://",),
    ),
)

_SCOPE_BREAK = Detector("blank_line", "break", r"(\n[ \t\r]*+\n)")
_PARTS_TYPE = """array<struct<
    start: bigint, rank: int, end: bigint, match_start: bigint, kind: string, role: string, weak: boolean>>"""
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add ``findings``, an array of (``kind``, ``role``, ``start``, ``end``, ``linked``, ``match_start``) per text.

    Offsets are zero-based code points, with ``end`` exclusive. ``start`` is the offset of the value, and
    ``match_start`` is the offset of the detector's full match, including the name the value is assigned to.
    Findings are sorted by start, then by the order of ``detectors``, and different kinds may overlap. A secret and an
    identifier or endpoint are ``linked`` if no blank line separates them, regardless of paragraph length.

    Each text is scanned in full and independently, so duplicate rows are kept, IDs are ignored and empty input returns
    no rows. Null and empty texts have no findings. Other columns are preserved; an existing ``findings`` is replaced.
    """
    text = text_or_empty()
    ranked_detectors = list(enumerate(detectors))
    anchor_parts = _detect_parts(
        text,
        [
            (rank, d)
            for rank, d in ranked_detectors
            if not (d.weak and d.role == SECRET)
        ],
    )
    dependent_detectors = [
        (rank, d) for rank, d in ranked_detectors if d.weak and d.role == SECRET
    ] + [(-1, _SCOPE_BREAK)]

    def add_dependent_parts(anchors: Column) -> Column:
        # Nothing can link without an identifier or endpoint, so skip the search for weak secrets and scope breaks.
        linkable = F.exists(anchors, lambda part: part["role"] != SECRET)
        return F.sort_array(
            F.when(
                linkable, F.concat(anchors, _detect_parts(text, dependent_detectors))
            ).otherwise(anchors)
        )

    findings = let(let(anchor_parts, add_dependent_parts), _filter_reportable)
    return unnest_columns(
        nest_columns(docs, findings=evaluate_once(findings)),
        {"findings": F.col("findings")},
    )


def redact_credentials(
    docs: DataFrame, mask: str = "[REDACTED]", detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Run :func:`find_credentials` and replace each run of adjacent or overlapping findings in ``text`` with ``mask``.

    Texts without findings, including nulls, are unchanged. Offsets in ``findings`` refer to the original text.
    """
    text, findings = F.col("text"), F.col("findings")

    def apply_mask(utf32_text: Column, running_max_ends: Column) -> Column:
        def build_segment(finding: Column, idx: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, idx - 1), F.lit(0))
            gap = _slice_code_points(utf32_text, prev_end, finding["start"])
            return F.when(
                (idx == 0) | (finding["start"] > prev_end), F.concat(gap, F.lit(mask))
            )

        suffix = _slice_code_points(
            utf32_text, F.array_max(running_max_ends), F.length(text)
        )
        return F.concat(F.concat_ws("", F.transform(findings, build_segment)), suffix)

    def redact_utf32(utf32_text: Column) -> Column:
        return let(
            scan(findings["end"], F.greatest),
            lambda running_max_ends: apply_mask(utf32_text, running_max_ends),
        )

    redacted = F.when(
        F.size(findings) > 0, let(F.encode(text, "UTF-32"), redact_utf32)
    ).otherwise(text)
    return find_credentials(docs, detectors).withColumn("text", redacted)


def _slice_code_points(utf32_text: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 text by code point. This seeks in O(1), whereas a string is scanned from the start on each slice."""
    # Decoding strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
    return F.decode(
        F.concat(
            F.lit(_BYTE_ORDER_MARK),
            F.substring(utf32_text, 4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )


def _detect_parts(
    text: Column, ranked_detectors: Sequence[tuple[int, Detector]]
) -> Column:
    empty = F.array().cast(_PARTS_TYPE)
    part_arrays = []
    for rank, detector in ranked_detectors:
        has_cue = reduce(
            or_, [text.contains(cue) for cue in detector.cues] or [F.lit(True)]
        )
        part_arrays.append(
            F.when(
                has_cue & text.rlike(detector.pattern),
                _find_matches(text, rank, detector),
            ).otherwise(empty)
        )
    return F.concat(empty, *part_arrays)


def _find_matches(text: Column, rank: int, detector: Detector) -> Column:
    """Locate a detector's matches. Spark doesn't return their offsets, so use cumulative gap and match lengths."""
    matches, values = (
        F.regexp_extract_all(text, F.lit(detector.pattern), group) for group in (0, 1)
    )
    strides = F.zip_with(
        F.split(text, detector.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def build_part(end: Column, match_groups: Column) -> Column:
        metadata = map(F.lit, (detector.kind, detector.role, detector.weak))
        return F.struct(
            end - F.length(match_groups[1]),
            F.lit(rank),
            end,
            end - F.length(match_groups[0]),
            *metadata,
        )

    groups = F.zip_with(matches, values, lambda match, value: F.array(match, value))
    parts = F.zip_with(scan(strides, add), groups, build_part).cast(_PARTS_TYPE)
    return F.filter(
        parts, lambda part: part["end"] - part["start"] >= detector.min_length
    )


def _filter_reportable(parts: Column) -> Column:
    """Return the strong or linked parts as findings. ``parts`` must be sorted by start offset."""

    def flag_linked(scopes: Column) -> Column:
        secret_flags = _interval_join(parts, scopes, [SECRET], [IDENTIFIER, ENDPOINT])
        other_flags = _interval_join(parts, scopes, [IDENTIFIER, ENDPOINT], [SECRET])
        return F.zip_with(
            secret_flags, other_flags, lambda secret, other: secret | other
        )

    def build_finding(part: Column, is_linked: Column) -> Column:
        fields = [part[name].alias(name) for name in ("kind", "role", "start", "end")]
        is_reportable = is_linked | (
            ~part["weak"] & (part["role"] != _SCOPE_BREAK.role)
        )
        return F.when(
            is_reportable,
            F.struct(
                *fields,
                is_linked.alias("linked"),
                part["match_start"].alias("match_start"),
            ),
        )

    findings = F.zip_with(
        parts,
        let(_find_nearest_parts(parts, [_SCOPE_BREAK.role]), flag_linked),
        build_finding,
    )
    return F.filter(findings, lambda finding: finding.isNotNull())


def _find_nearest_parts(parts: Column, roles: Sequence[str]) -> Column:
    """For each sorted part, return the start of the nearest part ``before`` and ``after`` it with one of ``roles``."""
    starts = F.transform(
        parts, lambda part: F.when(part["role"].isin(*roles), part["start"])
    )
    nearest_starts = scan(starts, F.greatest), F.reverse(
        scan(F.reverse(starts), F.least)
    )
    return F.zip_with(
        *nearest_starts,
        lambda before, after: F.struct(before.alias("before"), after.alias("after")),
    )


def _interval_join(
    parts: Column, scopes: Column, roles: Sequence[str], partner_roles: Sequence[str]
) -> Column:
    """Semi-join: flag each part that has one of ``roles`` and whose scope contains the start of a partner part."""

    def is_in_scope(scope: Column, partner: Column) -> Column:
        prev_in_scope = partner["before"] > F.coalesce(scope["before"], F.lit(-1))
        next_in_scope = partner["after"] < F.coalesce(
            scope["after"], partner["after"] + 1
        )
        return F.coalesce(prev_in_scope | next_in_scope, F.lit(False))

    partner_flags = F.zip_with(
        scopes, _find_nearest_parts(parts, partner_roles), is_in_scope
    )
    return F.zip_with(
        parts,
        partner_flags,
        lambda part, has_partner: part["role"].isin(*roles) & has_partner,
    )
