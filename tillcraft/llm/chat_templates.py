"""Chat templates, with escaping that prevents message text from being parsed as control strings."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

# A (role, text) pair.
Turn = tuple[str, str]

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A ``render`` function that formats turns as one string, and the control strings (``controls``) that it reserves.

    A control string inside a text is escaped by inserting a backslash after its first character. If backslashes are
    already there, one more is added, so escaping is reversible. Text without control strings is left unchanged.

    A template rejects invalid turns, such as roles that do not alternate, by raising an exception listed in ``refusals``.
    """

    render: Callable[[Sequence[Turn]], str]
    controls: tuple[str, ...] = ()
    refusals: tuple[type[Exception], ...] = (ValueError,)

    def __post_init__(self):
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def attempt(self, turns: Sequence[Turn]) -> str | None:
        """Render the turns, or return ``None`` if the template rejects them."""
        try:
            return self.render(turns)
        except self.refusals:
            return None

    def escape(self, text: str) -> str:
        """Escape every control string in ``text``."""
        return self._openings.sub(lambda match: match[0] + ESCAPE, text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self._openings.sub(lambda match: match[0].removesuffix(ESCAPE), text)

    @cached_property
    def _openings(self) -> re.Pattern:
        """Regex matching a control string's first character and any backslashes after it. Later backslashes are ignored."""
        backslashes = re.escape(ESCAPE) + "*+"
        patterns = [
            f"{re.escape(control[0])}{backslashes}(?={backslashes.join(map(re.escape, control[1:]))})"
            for control in self.controls
        ]
        return re.compile("|".join(patterns) or "(?!)")


# The (prefix, suffix) around the text of each standard role in the instruction format.
_INSTRUCT_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
_INSTRUCT_TURN_PATTERN = re.compile(
    "|".join(
        f"{re.escape(prefix)}(?P<{role}>.*?){re.escape(suffix)}"
        for role, (prefix, suffix) in _INSTRUCT_DELIMITERS.items()
    )
    + r"|\[ROLE\] (?P<role>.*?) \[SAYS\] (?P<text>.*?) \[/ROLE\]",
    re.DOTALL,
)


def _render_instruct(turns: Sequence[Turn]) -> str:
    rendered_turns = (
        text.join(
            _INSTRUCT_DELIMITERS.get(role) or (f"[ROLE] {role} [SAYS] ", " [/ROLE]")
        )
        for role, text in turns
    )
    return "<s>" + "".join(rendered_turns)


def _render_chatml(turns: Sequence[Turn]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


INSTRUCT = ChatTemplate(
    _render_instruct,
    (
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
)
CHATML = ChatTemplate(_render_chatml, ("<|im_start|>", "<|im_end|>"))


def parse_instruct(formatted: str) -> Iterator[Turn]:
    """Parse :data:`INSTRUCT` output back into unescaped turns, using only its delimiters."""
    for match in _INSTRUCT_TURN_PATTERN.finditer(formatted):
        role = match["role"] if match.lastgroup == "text" else match.lastgroup
        yield INSTRUCT.unescape(role), INSTRUCT.unescape(match[match.lastgroup])
