"""Format conversations for fine-tuning with any chat template, and locate each turn's span in the output.

The template is treated as a black box. It renders the first turn, then the first two, and so on; the text that each
output adds to the previous one is the newest turn's span. Re-rendering that turn with two different one-letter probes
locates its text within the span. Some templates rewrite history, for example by dropping the reasoning from earlier
responses. This is detected when an output diverges from the previous one within an earlier turn's text. The previous
output then becomes a separate training example, so every response is trained on exactly once, as it is rendered when
it is the newest turn.

A conversation may have any number of turns. Long ones are split into windows that are rendered in parallel, each with
a few preceding turns as context. This bounds task memory and makes the cost linear in the turns rather than quadratic.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcraft.llm.chat_templates import INSTRUCT, ChatTemplate, Turn, parse_instruct
from tillcraft.llm.columns import text_or_empty
from tillcraft.operators.joins import lookup
from tillcraft.operators.ordering import with_group_row_number
from tillcraft.sources.scratch import materialize_with_count

_SPAN_OFFSET_FIELDS = "start", "text_start", "text_end", "end"
_SPAN_TYPE = pa.struct(
    {
        "role": pa.string(),
        "trained": pa.bool_(),
        **dict.fromkeys(_SPAN_OFFSET_FIELDS, pa.int64()),
    }
)
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "text": pa.string(),
        "turns": pa.list_(_SPAN_TYPE),
        "rewrites_history": pa.bool_(),
        "looks_back": pa.bool_(),
        "refusal": pa.string(),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_BATCH_SIZE = 256


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    trained_roles: Collection[str] = ("assistant",),
    window_turns: int = 64,
    context_turns: int = 4,
) -> DataFrame:
    """Render the rows of each ``conv_id`` in ``turn`` order, escaping their ``role`` and ``text``.

    Returns one row per part, usually one per conversation; the zero-based ``first_turn`` gives their order. A part has
    its ``text`` and its ``turns``. Each turn records its ``role``, its span (``start`` to ``end``), its text span
    (``text_start`` to ``text_end``) and whether that text is ``trained`` on. Offsets are code points within the part.
    A part continues the previous one unless ``rewrites_history`` is set, in which case it begins with the rewritten
    turns, which are excluded from the loss.

    Conversations longer than ``window_turns`` are flagged ``windowed``, and the template sees only ``context_turns``
    turns before each window. If this truncation changes the output, as when the template numbers the turns, the
    preceding part is flagged ``looks_back``. Leading context turns are skipped if the template cannot start with them.
    A conversation or window that the template rejects does not fail the job: it produces one part with no text or
    turns and the error message in ``refusal``.

    Null roles and texts are treated as empty, null IDs form one conversation, and null turn numbers sort last. Ties on
    ``turn`` are broken by role and text, and duplicate rows become duplicate turns. Texts are never truncated, empty
    input produces no rows, and no other columns are read.
    """
    if not 0 < context_turns <= window_turns:
        raise ValueError("context_turns must be from 1 to window_turns")
    sort_keys = F.asc_nulls_last("turn"), "role", "text"
    conversation_key = F.struct(F.col("conv_id").cast("bigint").alias("id")).alias(
        "conversation"
    )
    rows = turns.select(
        conversation_key,
        "turn",
        *[text_or_empty(name).alias(name) for name in ("role", "text")],
    )
    renderer = _WindowRenderer(
        template, frozenset(trained_roles), window_turns, context_turns
    )

    def render_windows(df: DataFrame, windowed: bool) -> DataFrame:
        sorted_df = df.repartition("conversation", "window").sortWithinPartitions(
            "conversation", "window", *sort_keys
        )
        sorted_df = sorted_df.select("conversation.id", "window", "role", "text")
        return sorted_df.mapInArrow(
            renderer.render, from_arrow_schema(_PARTS_SCHEMA)
        ).withColumn("windowed", F.lit(windowed))

    turn_counts = rows.groupBy("conversation").count()
    long_conversations, n_long = materialize_with_count(
        turn_counts.where(F.col("count") > window_turns).select("conversation")
    )
    parts = render_windows(
        lookup(rows, long_conversations, "conversation", "left_anti").withColumn(
            "window", F.lit(0)
        ),
        False,
    )
    if not n_long:
        return parts
    numbered_df = with_group_row_number(
        lookup(rows, long_conversations, "conversation", "left_semi"),
        ["conversation"],
        sort_keys,
        "number",
    )
    # Each window also gets one lookahead turn, which determines how its last turn ends when more turns follow.
    first_window, last_window = (
        F.floor((F.col("number") - 1 + offset) / window_turns)
        for offset in (-1, context_turns)
    )
    window_ids = F.explode(F.sequence(F.greatest(first_window, F.lit(0)), last_window))
    return parts.union(
        render_windows(numbered_df.withColumn("window", window_ids), True)
    )


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Compute checksums of conversations formatted with :data:`INSTRUCT`, for comparison with their source.

    ``n_turns`` and ``turns_sha256`` are derived by parsing the delimiters in the formatted text; the hash covers each
    role and text followed by a newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped texts that are trained
    on. A digest must be computed sequentially, so a windowed conversation's parts stream through one task in batches.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                _digest_conversation(*group)
                for group in groupby(_rows(batches), itemgetter("conv_id"))
            ),
            _DIGESTS_SCHEMA,
        )

    windowed_parts = (
        parts.where("windowed")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    dfs = parts.where("NOT windowed"), windowed_parts
    return DataFrame.union(
        *[
            df.mapInArrow(digest_partition, from_arrow_schema(_DIGESTS_SCHEMA))
            for df in dfs
        ]
    )


@dataclass
class Rendering:
    """One template output and the ``spans`` of the turns that first appear in it, keyed by turn index."""

    text: str = ""
    rewritten: bool = False
    spans: dict[int, dict[str, int]] = field(default_factory=dict)


def locate_turns(template: ChatTemplate, turns: Sequence[Turn]) -> Iterator[Rendering]:
    """Render successively longer prefixes of ``turns``, yielding each output that the next rewrites, then the last.

    Prefixes that the template rejects, such as a lone system message, are skipped. Their turns are located in the next
    output, where every span but the newest ends with its text. If the full sequence is rejected, the error propagates.
    """
    current, n_located = Rendering(), 0
    for length in range(1, len(turns) + 1):
        prefix = turns[:length]
        if (
            text := (
                template.attempt(prefix)
                if length < len(turns)
                else template.render(prefix)
            )
        ) is None:
            continue
        text_bounds = {
            i: _find_text_bounds(template, prefix, i, text)
            for i in range(n_located, length)
        }
        start = min(
            _common_prefix_length(current.text, text), text_bounds[n_located][0]
        )
        if n_located and start < current.spans[n_located - 1]["text_end"]:
            yield current
            current = Rendering(rewritten=True)
            start = text_bounds[n_located][0]
        elif n_located:
            # Any suffix that only terminates the whole output, such as an EOS token, now belongs to the new turn.
            current.spans[n_located - 1]["end"] = start
        for i, (text_start, text_end) in text_bounds.items():
            end = text_end if i + 1 < length else len(text)
            current.spans[i], start = (
                dict(zip(_SPAN_OFFSET_FIELDS, (start, text_start, text_end, end))),
                end,
            )
        current.text, n_located = text, length
    yield current


def _find_text_bounds(
    template: ChatTemplate, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int]:
    """Return the offsets of one turn's text in ``output``: the range that changes when that text is replaced."""
    probe_a, probe_b = (
        template.render(
            [*turns[:index], (turns[index][0], letter), *turns[index + 1 :]]
        )
        for letter in "AB"
    )
    start = min(
        _common_prefix_length(probe_a, probe_b), _common_prefix_length(probe_a, output)
    )
    suffix_length = min(
        _common_prefix_length(probe_a[::-1], probe_b[::-1]),
        _common_prefix_length(probe_a[::-1], output[::-1]),
    )
    return start, max(len(output) - suffix_length, start)


@dataclass(frozen=True)
class _WindowRenderer:
    """Renders sorted rows one window at a time and trims the context and lookahead turns from each output."""

    template: ChatTemplate
    trained_roles: frozenset[str]
    size: int
    context: int

    def render(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), itemgetter("id", "window"))
        return _to_record_batches(
            (
                part
                for key, rows in groups
                for part in self._or_refusal(*key, list(rows))
            ),
            _PARTS_SCHEMA,
        )

    def _or_refusal(
        self, conv_id: int | None, window: int, rows: list[dict]
    ) -> list[dict]:
        try:
            return list(self._parts(conv_id, window, rows))
        except self.template.refusals as error:
            return [
                dict(
                    zip(
                        _PARTS_SCHEMA.names,
                        (conv_id, window * self.size, "", [], False, False, str(error)),
                    )
                )
            ]

    def _parts(
        self, conv_id: int | None, window: int, rows: list[dict]
    ) -> Iterator[dict]:
        turns = [
            (self.template.escape(row["role"]), self.template.escape(row["text"]))
            for row in rows
        ]
        n_skipped = self._opening(turns) if window else 0
        rows, turns, window_start = (
            rows[n_skipped:],
            turns[n_skipped:],
            self.context - n_skipped if window else 0,
        )
        window_end = window_start + self.size
        renderings = list(locate_turns(self.template, turns))
        looks_back = window_end < len(turns) and self._differs_in_next_window(
            renderings[-1], turns
        )
        for rendering in renderings:
            if not (
                turn_indices := [
                    i for i in rendering.spans if window_start <= i < window_end
                ]
            ):
                continue
            rewrites_history = rendering.rewritten and turn_indices[0] == min(
                rendering.spans
            )
            base_offset = (
                0 if rewrites_history else rendering.spans[turn_indices[0]]["start"]
            )
            spans = [
                {
                    "role": rows[i]["role"],
                    "trained": rows[i]["role"] in self.trained_roles,
                }
                | {
                    name: offset - base_offset
                    for name, offset in rendering.spans[i].items()
                }
                for i in turn_indices
            ]
            first_turn = window * self.size + turn_indices[0] - window_start
            text = rendering.text[
                base_offset : rendering.spans[turn_indices[-1]]["end"]
            ]
            flags = rewrites_history, looks_back and turn_indices[-1] + 1 == window_end
            yield dict(
                zip(
                    _PARTS_SCHEMA.names,
                    (conv_id, first_turn, text, spans, *flags, None),
                )
            )

    def _opening(self, turns: Sequence[Turn]) -> int:
        """Return the index of the first context turn that the template accepts as a start, or 0 if there is none."""
        return next(
            (
                i
                for i in range(self.context)
                if self.template.attempt(turns[i:]) is not None
            ),
            0,
        )

    def _differs_in_next_window(
        self, current_rendering: Rendering, turns: Sequence[Turn]
    ) -> bool:
        overlap_turns = turns[-self.context - 1 :]
        *_, next_rendering = locate_turns(
            self.template, overlap_turns[self._opening(overlap_turns) :]
        )
        current_text, next_text = (
            r.text[r.spans[max(r.spans)]["start"] :]
            for r in (current_rendering, next_rendering)
        )
        return current_text != next_text


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = [f"{role}\n{text}\n" for role, text in parse_instruct(part["text"])]
        trained_texts = (
            part["text"][span["text_start"] : span["text_end"]]
            for span in part["turns"]
            if span["trained"]
        )
        loss_text = "".join(map(INSTRUCT.unescape, trained_texts))
        turns_hash.update("".join(turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGESTS_SCHEMA.names, values))


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the common prefix. Comparing slices is far faster than looping over characters."""
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(1, len(left) + 1),
        True,
        key=lambda length: not right.startswith(left[:length]),
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _BATCH_SIZE):
            yield from batch.slice(offset, _BATCH_SIZE).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, _BATCH_SIZE)
    )
