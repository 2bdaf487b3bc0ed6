import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, documents, lower_ascii
from tillcraft.llm.license_rules import RULES, Rule
from tillcraft.llm.licenses import LicenseScanner, scan_licenses
from tillcraft.llm.queries import license_report
from tillcraft.llm.tables import read_table

SCANNER = LicenseScanner(RULES)
FAMILY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def standing(text, scanner=SCANNER):
    return [
        hit["label"]
        for hit in scanner.scan(text.encode())["detections"]
        if hit["label"] and not hit["suppressed"]
    ]


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        ("CC-BY-NC-SA, or else cc_by", ["cc-by-nc-sa", "cc-by"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        ("the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("the GNU Lesser General Public License", ["lgpl"]),
        ("GNU Lesser General Public License v3", ["lgpl-3.0"]),
        (
            "SPDX-License-Identifier: GPL-2.0-only OR Apache-2.0",
            ["gpl-2.0", "apache-2.0"],
        ),
        ("Released under the MIT License. All rights\nreserved.", ["mit", "reserved"]),
        ("This file is not licensed under the GNU General Public License.", []),
        ("It is not in the public domain. Tous droits réservés.", ["reserved"]),
        ("A general idea, mit der Bahn, cc bypass, occ by, Apache 2.0.59.", []),
    ],
)
def test_most_specific_rule_takes_precedence(text, labels):
    assert standing(text) == labels


def test_priority_containment_and_ties():
    rules = [
        Rule("first", ("b",), "a b", 1, 1),
        Rule("twin", ("b",), "a b", 1, 1),
        Rule("crossing", ("b",), "b c", 1, 1),
        Rule("inner", ("c",), "c", 1, 1),
        Rule("long but low", ("c",), "c d e f", 0, 1),
        Rule("under the suppressed", ("f",), "f", -1, 1),
    ]
    assert standing("a b c d e f", LicenseScanner(rules)) == [
        "first",
        "crossing",
        "under the suppressed",
    ]


def test_spans_use_word_and_code_point_offsets():
    text = "🙂 é: (CC BY)"
    (hit,) = SCANNER.scan(text.encode())["detections"]
    assert (hit["first_word"], hit["end_word"], text[hit["start"] : hit["end"]]) == (
        2,
        4,
        "CC BY",
    )


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(RULES))
    assert set(rule.keywords) & set(
        data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
    )


def test_report_matches_brute_force(spark, tiny, tmp_path):
    notices = documents(
        spark,
        [
            "cc by cc by-sa; Lesser General Public License",
            "écc by",
            None,
            "x " * 9000 + "CC BY",
        ],
    )
    docs = read_table(spark, tiny, "documents").union(
        notices.withColumn("doc_id", -1 - notices.doc_id)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    texts = dict(docs.select("doc_id", "text").collect())
    result = license_report(spark, str(tmp_path)).collect()
    assert len(result) == len(texts)
    for row in result:
        tokens = tokenize_license_text(texts[row.doc_id])
        ngrams = [
            (pos, " ".join(tokens[pos : pos + length]))
            for pos in range(len(tokens))
            for length in (2, 3)
        ]
        matches = {
            pos: FAMILY_PHRASES[phrase]
            for pos, phrase in ngrams
            if phrase in FAMILY_PHRASES
        }
        assert row[1:5] == (
            len(tokens),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(matches.values())))
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )


def test_edge_case_rows_are_preserved_with_no_licenses(odd, empty):
    result = scan_licenses(odd).collect()
    assert [row[:5] for row in result] == EDGE_CASE_ROWS
    for row in result:
        assert (row.n_words, row.licenses, row.license_score) == (
            len(tokenize_license_text(row.text)),
            [],
            0,
        )
    assert scan_licenses(empty).collect() == []
