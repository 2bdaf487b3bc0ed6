"""All credentials, accounts and hosts in this file are fake test data."""

import hashlib
import random
import re

from tests.llm.support import EDGE_CASE_ROWS, documents
from tillcraft.llm.credentials import find_credentials, redact_credentials
from tillcraft.llm.queries import credential_report

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET = "madeUp0Secret/" * 3
BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]


def test_low_confidence_matches_require_a_nearby_related_match(spark):
    cases = {
        f"just {FAKE_SECRET} alone": [],
        "user=alice host=db.example": [],
        "pwd=abcd and pin: 1234": [],
        "password=p@ss!w0rd": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY, True),
            ("random_string", FAKE_SECRET, True),
        ],
        f"{FAKE_SECRET}\n{FAKE_ACCESS_KEY}": [
            ("random_string", FAKE_SECRET, True),
            ("access", FAKE_ACCESS_KEY, True),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY, False)],
        FAKE_ACCESS_KEY
        + "🙂" * 199
        + " "
        + FAKE_SECRET: [
            ("access", FAKE_ACCESS_KEY, True),
            ("random_string", FAKE_SECRET, True),
        ],
        FAKE_ACCESS_KEY
        + "🙂" * 5000
        + " "
        + FAKE_SECRET: [
            ("access", FAKE_ACCESS_KEY, True),
            ("random_string", FAKE_SECRET, True),
        ],
        "user: bob\n\nuser: eve\npwd: abcd": [
            ("account", "eve", True),
            ("loose_secret", "abcd", True),
        ],
        "postgres://bob:pa55@db.example:5432/shop": [
            ("url_user", "bob", True),
            ("url_password", "pa55", True),
            ("service_url", "db.example:5432", True),
        ],
        f"see https://news.example/a and {FAKE_SECRET}": [],
        "-----BEGIN PRIVATE KEY-----\nbWFk\ndXA=\n-----END PRIVATE KEY-----": [
            ("private_key", "bWFk\ndXA=", False)
        ],
        "ghp_" + "x" * 36: [("service_token", "ghp_" + "x" * 36, False)],
    }
    for row in find_credentials(documents(spark, cases)).collect():
        assert [
            (finding.kind, row.text[finding.start : finding.end], finding.linked)
            for finding in row.findings
        ] == cases[row.text]


def test_credential_fields_link_within_but_not_across_paragraphs(spark):
    # A synthetic configuration block.
    settings = "\n" + "retries = 3\n" * 500
    cases = {
        f"user=alice{settings}pwd=hunter22": f"user=[REDACTED]{settings}pwd=[REDACTED]",
        f"pwd=hunter22{settings}host=db.example": f"pwd=[REDACTED]{settings}host=[REDACTED]",
        f"user=alice{settings}password=hunter22": f"user=[REDACTED]{settings}password=[REDACTED]",
        f"{FAKE_ACCESS_KEY}{settings}pwd=hunter22": f"[REDACTED]{settings}pwd=[REDACTED]",
    }
    unlinked = [
        f"user=alice{settings}\npwd=hunter22",
        f"user=alice{settings}\n{FAKE_SECRET}",
    ]
    result = redact_credentials(documents(spark, [*cases, *unlinked])).collect()
    assert [[finding.linked for finding in row.findings] for row in result] == [
        [True, True]
    ] * 4 + [[]] * 2
    assert [row.text for row in result] == [*cases.values(), *unlinked]


def test_report_matches_brute_force_without_python_udfs_or_shuffles(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "ToKen",
        "secret",
        "api_key",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "é🙂",
        "abc",
    ]
    fragments += ["0f" * 6, "AKIA", FAKE_ACCESS_KEY]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        "secret=token: abcdefgh",
        f"é token={'ab' * 12} {FAKE_ACCESS_KEY}\n" * 3000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = credential_report(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
    result = report_df.collect()
    assert len(result) == len(texts)
    for row in result:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, min_length) in enumerate(BASE_PATTERNS)
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if len(match[1]) >= min_length
        )
        assert list(row[1:4]) == [
            sum(span[1] == rank for span in spans) for rank in range(3)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest()
        )
        assert {span[2] for span in spans} <= set(row.spans.split(","))


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    docs = documents(spark, [f'🙂 token = "{"ab" * 12}" user=bob'])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = credential_report(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:35,hex:11:35,account:42:45"
    assert row.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()
    assert (
        redact_credentials(docs).first().text
        == '🙂 token = "[REDACTED]" user=[REDACTED]'
    )


def test_redaction_merges_overlapping_findings_and_leaves_no_credentials(spark):
    cases = {
        f'🙂 token = "x{"ab" * 12}y" end': '🙂 token = "[REDACTED]" end',
        f"{FAKE_ACCESS_KEY} and {FAKE_SECRET}": "[REDACTED] and [REDACTED]",
        "password=short": "password=short",
        "password=short, user=alice": "password=[REDACTED], user=[REDACTED]",
        "user=alice password=p@ss!w0rd host=db.local": "user=[REDACTED] password=[REDACTED] host=[REDACTED]",
        "password=Tr0ub4dor&3!xyz next": "password=[REDACTED] next",
        "secret: 'correct horse battery' next": "secret: '[REDACTED]' next",
        '{"user": "bob", "passwd": "a b;c,d"}': '{"user": "[REDACTED]", "passwd": "[REDACTED]"}',
        "Uid=bob;Password=a;b,c!;Port=1": "Uid=[REDACTED];Password=[REDACTED];Port=1",
    }
    redacted = [
        row.text for row in redact_credentials(documents(spark, cases)).collect()
    ]
    assert redacted == list(cases.values())
    assert not any(
        row.findings for row in find_credentials(documents(spark, redacted)).collect()
    )


def test_edge_case_rows_are_unchanged(odd, empty):
    result = redact_credentials(odd).collect()
    assert [(row[:5], row.findings, row.row) for row in result] == [
        (row, [], "extra") for row in EDGE_CASE_ROWS
    ]
    assert redact_credentials(empty).collect() == []


def test_redacts_private_keys_with_headers_or_escaped_newlines(spark):
    key_bodies = {
        "RSA PRIVATE KEY": "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n"
        + "bWFk\n" * 5000
        + "dXA=",
        "PGP PRIVATE KEY BLOCK": "Version: made up (1.0)\n\nbWFk\n=dXA",
        "PRIVATE KEY": r"\nbWFk\ndXA=\n",
    }
    format_pem = "-----BEGIN {0}-----{1}-----END {0}-----".format
    non_secrets = [
        format_pem("PUBLIC KEY", "bWFk"),
        "-----BEGIN PRIVATE KEY----- starts a key. " * 5000,
    ]
    texts = [*map(format_pem, key_bodies, key_bodies.values()), *non_secrets]
    redacted = [
        row.text for row in redact_credentials(documents(spark, texts)).collect()
    ]
    assert (
        redacted
        == [format_pem(kind, "[REDACTED]") for kind in key_bodies] + non_secrets
    )


def test_redacts_many_secrets_and_preserves_surrounding_text(spark):
    format_line = "\ufeff🙂 file {} {}".format
    text = "".join(format_line(i, f"{i:032x}") for i in range(40_000)) + "\ufffe end"
    (redacted,) = redact_credentials(documents(spark, [text])).select("text").collect()
    assert (
        redacted.text
        == "".join(format_line(i, "[REDACTED]") for i in range(40_000)) + "\ufffe end"
    )
