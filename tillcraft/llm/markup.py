"""Parse possibly malformed HTML into lines of text annotated with their position in the DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Every alternative can also terminate at the end of input, so an unclosed construct is scanned only once.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncate long character references: Python rejects integer strings with thousands of digits, and eight significant
# digits are already outside the Unicode range.
_DECIMAL_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_WORD_CHAR = re.compile(r"\w")
_WHITESPACE = re.compile(r"[ \t-\r]{2,}|[\t-\r]")

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}
# Tags, ARIA roles and class/id tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Class prefixes that describe an element's content or state rather than its role, e.g. "has-sidebar" or "tag-cookies".
_QUALIFIERS = {"category", "has", "is", "no", "tag", "with", "without"}
# Class suffixes that describe the state of an <article>, e.g. "comments-open".
_STATES = {"closed", "disabled", "enabled", "free", "open"}
# Generic layout tokens. A boilerplate token combined with any other token, e.g. "share-price", is ambiguous.
_GENERIC_NAMES = set(
    "area article articles bar block body bottom box btn button buttons container content form global header inline "
    "inner item items left link links list main outer page panel post posts primary reader right section signup site "
    "slot stories text thread top unit user wrap wrapper".split()
)
_PAGE_HEADER_NAMES = {"banner", "header", "masthead", "navbar", "topbar"}


class BoilerplateHint(IntEnum):
    """How strongly the markup suggests that a line is boilerplate."""

    NONE = 0
    WEAK = 1
    STRONG = 2


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with a hash of its block-level DOM ``path`` and its enclosing ``article`` and ``main``.

    ``chrome`` is true if the element or an ancestor is hidden or has a boilerplate tag or role. ``suspect`` is the
    nearest element (itself or an ancestor) that is a form or has an unambiguous boilerplate name, and ``doubt`` marks a
    block whose name only contains a boilerplate token. Both are cleared if the main content is found inside.
    ``may_wrap`` is true for a suspect that could wrap the whole page, which excludes page headers.
    """

    tag: str
    parent: "Element | None" = None
    path: int = 0
    article: "Element | None" = None
    main: "Element | None" = None
    in_link: bool = False
    chrome: bool = False
    suspect: "Element | None" = None
    doubt: "Element | None" = None
    may_wrap: bool = False


class Line(NamedTuple):
    """The text of a block, or a segment of it between line breaks, and whether all of its words are link text.

    ``holder`` is the block, or an inline descendant that has a boilerplate name and contains all of the line's words.
    """

    text: str
    block: Element
    holder: Element
    all_links: bool


class Page:
    """A parsed page's ``title`` and ``lines`` in document order, excluding scripts, styles and explicit boilerplate.

    ``named`` holds a boilerplate hint per line, derived from the names of its enclosing elements. These hints always
    apply to whole lines; they never split a line or remove part of it.
    """

    def __init__(self, html: str):
        self.title = ""
        self._open = [Element("")]
        self._blocks = []
        self._open_tags = Counter()
        self._blocks.append(self._open[0])
        self.lines = []
        self._pieces = []
        self._holders = []
        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            raw_tag, raw_text, closing, tag, attributes = match.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or raw_text
        self._text(html[position:])
        self._break_line()
        content_wrappers = None, _find_content_wrapper(self.lines)
        h1_containers = {
            None,
            *[line.holder.doubt for line in self.lines if line.block.tag == "h1"],
        }
        self.named = [
            (
                BoilerplateHint.STRONG
                if line.holder.suspect not in content_wrappers
                else BoilerplateHint(line.holder.doubt not in h1_containers)
            )
            for line in self.lines
        ]

    def _text(self, raw: str) -> None:
        if not self._open[-1].chrome:
            self._pieces.append(
                unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            if _WORD_CHAR.search(self._pieces[-1]):
                self._holders.append(self._open[-1])

    def _break_line(self) -> None:
        if self._pieces:
            text = "".join(self._pieces).strip()
            if "  " in text or not text.isprintable():
                text = _WHITESPACE.sub(" ", text)
            if text:
                block = self._blocks[-1]
                containers = self._holders
                container = (
                    containers[0]
                    if len({el.suspect for el in containers}) == 1
                    and block.tag != "pre"
                    else block
                )
                self.lines.append(
                    Line(
                        text,
                        block,
                        container,
                        {el.in_link for el in containers} == {True},
                    )
                )
            self._pieces, self._holders = [], []

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._break_line()
            while tag != "br" and (
                self._blocks[-1].tag == "p"
                or self._blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._blocks[-1].tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag != "a" and not is_block
        ):
            return
        parent = self._open[-1]
        path = crc32(tag.encode(), parent.path) if is_block else parent.path
        element = Element(
            tag,
            parent,
            path,
            parent.article,
            parent.main,
            parent.in_link,
            parent.chrome,
            parent.suspect,
        )
        if not parent.chrome:
            _classify_element(element, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._blocks.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._break_line()
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._blocks[-1]:
                self._break_line()
                self._blocks.pop()
            if element.tag == tag:
                return


def _find_content_wrapper(lines: list[Line]) -> Element | None:
    """Return the suspected boilerplate element that actually wraps the main content, if any.

    It must contain the page's ``<h1>`` and more body text than is found outside all suspected elements.
    """
    h1_containers = [line.holder.suspect for line in lines if line.block.tag == "h1"]
    if None in h1_containers:
        return None
    text_lengths = Counter()
    for line in lines:
        text_lengths[line.holder.suspect] += len(line.text) * (
            line.block.tag != "h1" and not line.all_links
        )
    return max(
        [None, *[candidate for candidate in h1_containers if candidate.may_wrap]],
        key=text_lengths.__getitem__,
    )


def _classify_element(element: Element, attributes: str) -> None:
    """Set an element's boilerplate, link and content markers in place, based on its tag and attributes."""
    tag = element.tag
    attrs = (
        {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        if attributes
        else {}
    )
    role = attrs.get("role", "").lower()
    style = attrs.get("style", "").lower().replace(" ", "")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    element.chrome = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden
    element.in_link |= tag == "a" and "href" in attrs

    names = [{tag}] if tag == "header" else []
    if tag not in ("html", "body") and ("class" in attrs or "id" in attrs):
        # Heading and section IDs are usually slugs of their text, so they are a poor signal of the element's role.
        ids = [] if tag in HEADING_TAGS else _tokenize_names(attrs.get("id", ""), tag)
        names += _tokenize_names(attrs.get("class", ""), tag) + [
            name for name in ids if tag != "section" or _is_boilerplate_name(name)
        ]
    tokens = set().union(*names)
    if (
        tag == "form"
        or ("header" in tokens and not (element.article or element.main))
        or any(map(_is_boilerplate_name, names))
    ):
        element.suspect, element.may_wrap = element, tokens.isdisjoint(
            _PAGE_HEADER_NAMES
        )
    elif tag in _BLOCK_TAGS and not tokens.isdisjoint(_BOILERPLATE_NAMES):
        element.doubt = element
    if element in (element.suspect, element.doubt):
        element.path = crc32(" ".join(sorted(tokens)).encode(), element.path)

    if tag == "article" or role == "article":
        element.article = element
    if tag == "main" or role == "main":
        element.main = element
    if element.main is element or (tag == "h1" and element.article):
        while element and (element.suspect or element.doubt):
            element.suspect, element.doubt, element = None, None, element.parent


def _tokenize_names(attribute: str, tag: str) -> list[set[str]]:
    """Split each name in a class or id attribute into a token set, skipping names that describe content or state."""
    tokenized = (
        [token.lower() for token in _NAME_PART.findall(name)]
        for name in attribute.split()
    )
    state_suffixes = _STATES if tag == "article" else ()
    return [
        set(tokens)
        for tokens in tokenized
        if tokens and tokens[0] not in _QUALIFIERS and tokens[-1] not in state_suffixes
    ]


def _is_boilerplate_name(name: set[str]) -> bool:
    return (
        not name.isdisjoint(_BOILERPLATE_NAMES)
        and name - _BOILERPLATE_NAMES <= _GENERIC_NAMES
    )
