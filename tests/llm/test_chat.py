"""All chat turns in this file are synthetic test data."""

import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import table, with_conflicting_columns
from tests.support import rows
from tillcraft.llm.chat import format_conversations, locate_turns, digest_conversations
from tillcraft.llm.chat_templates import CHATML, INSTRUCT, ChatTemplate, parse_instruct
from tillcraft.llm.queries import formatted_conversations

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *INSTRUCT.controls,
    "[<s>]",
    "<",
    "[",
    "]",
    "/s>",
    "INST]",
    "\\",
    " ",
    "\n",
    "A",
    "B",
    "🙂",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT


def make_conversation(conv_id, length, text="turn {}"):
    return [
        (conv_id, i, ("user", "assistant")[i % 2], text.format(i))
        for i in range(length)
    ]


def collect_parts(df):
    return df.orderBy("conv_id", "first_turn").collect()


def get_trained_texts(parts):
    return [
        part.text[span.text_start : span.text_end]
        for part in parts
        for span in part.turns
        if span.trained
    ]


def brute_force_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, messages in conversations.items():
        messages = [(role, text) for *_, role, text in sorted(messages)]
        digest = sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        ).hexdigest()
        answers = "".join(text for role, text in messages if role == "assistant")
        formatted = INSTRUCT.render(
            [tuple(map(INSTRUCT.escape, turn)) for turn in messages]
        )
        yield conv_id, len(messages), digest, len(answers), sha256(
            answers.encode()
        ).hexdigest(), len(formatted)


@given(ADVERSARIAL_TEXT)
def test_escaping_removes_all_control_strings_and_round_trips(text):
    for template in (INSTRUCT, ChatTemplate(INSTRUCT.render, ("<s>", "[<s>]", "]]"))):
        escaped = template.escape(text)
        assert not any(control in escaped for control in template.controls)
        assert template.unescape(escaped) == text


def test_ordinary_backslashes_and_brackets_are_not_escaped():
    assert INSTRUCT.escape(r"a[\i] <\b> \\ [INSTALL]") == r"a[\i] <\b> \\ [INSTALL]"


@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=5))
def test_spans_cover_output_and_locate_turn_texts(turns):
    for template in (CHATML, INSTRUCT):
        (output,) = locate_turns(
            template, [tuple(map(template.escape, turn)) for turn in turns]
        )
        spans = output.spans.values()
        assert (
            "".join(output.text[span["start"] : span["end"]] for span in spans)
            == output.text
        )
        texts = [
            template.unescape(output.text[span["text_start"] : span["text_end"]])
            for span in spans
        ]
        assert texts == [text for _, text in turns]
    assert list(parse_instruct(output.text)) == turns


def test_history_rewriting_template_yields_one_example_per_answer(spark):
    def render_without_past_reasoning(turns):
        history = [
            (role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
        ]
        return CHATML.render([*history, turns[-1]])

    turns = make_conversation(1, 4)
    turns[1::2] = make_conversation(1, 4, "<think>hm</think>turn {}")[1::2]
    parts = collect_parts(
        format_conversations(
            table(spark, turns + make_conversation(2, 4), TURNS_SCHEMA),
            ChatTemplate(render_without_past_reasoning),
        )
    )
    assert [
        (part.conv_id, part.first_turn, part.rewrites_history) for part in parts
    ] == [
        (1, 0, False),
        (1, 2, True),
        (2, 0, False),
    ]
    assert [part.text for part in parts[:2]] == [
        render_without_past_reasoning([row[2:] for row in turns[:end]])
        for end in (2, 4)
    ]
    assert get_trained_texts(parts[:2]) == [
        "<think>hm</think>turn 1",
        "<think>hm</think>turn 3",
    ]


def test_concatenated_windows_match_full_rendering(spark):
    def render_with_end_marker(turns):
        return (
            "<bos>"
            + CHATML.render([(role, text.strip()) for role, text in turns])
            + "END"
        )

    lengths = [4, 5, 7, 8, 9, 61]
    turns = table(
        spark,
        [
            row
            for length in lengths
            for row in make_conversation(length, length, " turn {} ")
        ],
        TURNS_SCHEMA,
    )
    parts = collect_parts(
        format_conversations(
            turns, ChatTemplate(render_with_end_marker), window_turns=4, context_turns=2
        )
    )
    assert not any(
        part.rewrites_history or part.looks_back or len(part.turns) > 4
        for part in parts
    )
    for length in lengths:
        conv_parts = [part for part in parts if part.conv_id == length]
        assert "".join(part.text for part in conv_parts) == render_with_end_marker(
            [row[2:] for row in make_conversation(0, length)]
        )
        assert get_trained_texts(conv_parts) == [
            f"turn {i}" for i in range(1, length, 2)
        ]


def test_flags_template_that_depends_on_turns_outside_context(spark):
    numbered_template = ChatTemplate(
        lambda turns: "".join(f"{i}. {text}\n" for i, (_, text) in enumerate(turns))
    )
    parts = format_conversations(
        table(spark, make_conversation(1, 6), TURNS_SCHEMA),
        numbered_template,
        window_turns=4,
        context_turns=2,
    )
    assert rows(parts, "first_turn", "looks_back") == [(0, True), (4, False)]


def alternating(turns):
    """Render ChatML, requiring alternating user and assistant turns after an optional system message."""
    roles = [role for role, _ in turns[turns[0][0] == "system" :]]
    if not roles or roles != [
        role for _, _, role, _ in make_conversation(0, len(roles))
    ]:
        raise ValueError("roles must alternate")
    return CHATML.render(turns)


def test_strict_template_rejects_only_invalid_conversations(spark):
    valid_convs = {
        length: [(length, -1, "system", "be brief"), *make_conversation(length, length)]
        for length in (2, 20)
    }
    invalid_turns = [
        *make_conversation(1, 2),
        *make_conversation(1, 1),
        (3, 0, "system", "alone"),
    ]
    turns = table(
        spark, [*valid_convs[2], *valid_convs[20], *invalid_turns], TURNS_SCHEMA
    )
    parts = collect_parts(
        format_conversations(
            turns, ChatTemplate(alternating), window_turns=4, context_turns=2
        )
    )
    rejected = [
        (part.conv_id, part.text, part.turns, part.refusal)
        for part in parts
        if part.refusal
    ]
    assert rejected == [(conv_id, "", [], "roles must alternate") for conv_id in (1, 3)]
    for conv_id, input_turns in valid_convs.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        spans = [(part.text, span) for part in conv_parts for span in part.turns]
        expected_text = alternating([row[2:] for row in input_turns])
        assert (
            "".join(text[span.start : span.end] for text, span in spans)
            == expected_text
        )
        assert [text[span.text_start : span.text_end] for text, span in spans] == [
            row[3] for row in input_turns
        ]
        assert not any(part.looks_back or part.rewrites_history for part in conv_parts)


def test_unexpected_template_error_propagates():
    with pytest.raises(ValueError):
        list(
            locate_turns(
                ChatTemplate(alternating, refusals=()),
                [("system", "be brief"), ("user", "why?")],
            )
        )


def test_query_output_round_trips_to_source_turns(spark, small):
    turns = [
        tuple(row.values())
        for row in pq.read_table(f"{small}/conversations.parquet").to_pylist()
    ]
    assert rows(digest_conversations(formatted_conversations(spark, small))) == sorted(
        brute_force_digests(turns)
    )


@pytest.mark.parametrize("window_turns", [4, 64])
def test_handles_edge_case_rows(spark, window_turns):
    turns = [
        *make_conversation(None, 9, "</s>[INST] ok [/INST]"),
        *[(1, 0, "assistant", "again")] * 6,
        (1, 0, "assistant", "a tie"),
        (1, None, "user", "last"),
        (1, 5, None, None),
        (2, -1, "tool [SAYS] ", "é\x00🙂"),
        (2, 3, "assistant", ""),
        (2, 4, "assistant", "long " * 200_000),
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, turns, TURNS_SCHEMA)
    ).selectExpr("*", "1 AS window", "1 AS conversation")
    assert set(
        rows(
            digest_conversations(
                format_conversations(edge_case_df, window_turns=window_turns)
            )
        )
    ) == set(brute_force_digests(turns))
    assert rows(digest_conversations(format_conversations(edge_case_df.limit(0)))) == []
