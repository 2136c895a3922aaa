"""Lenient parsing of HTML into block elements and their text.

Each element is identified by its path from the root, so the same tag in different roles produces different tokens.
Elements that the markup itself identifies as non-content, such as scripts, menus and forms, are dropped here.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import zstandard
from xxhash import xxh3_64_intdigest

# Block-level elements, raw text elements, void elements, and elements implicitly closed by a sibling's start tag.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags, and keywords in a class, id or role, that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Post or comment numbers in a class or id, which vary between elements with the same role.
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+\b|\d{4,}")
_LETTERS_PATTERN = re.compile(r"[a-z]+")
# Classes that describe an article's topic or surrounding layout rather than the element's role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"\b(?:category|tag|has|with|no)[-_]\S*")
# Character references far outside the Unicode range, which may exceed Python's digit limit for integer parsing.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_LINE_BREAK = "\0"
_PARAGRAPH_BREAK_PATTERN = re.compile(r"\0\s*\0")

OPEN, CLOSE, TEXT = range(3)
NUM_KINDS = 4


def token(parent_path: int, content: str, kind: int) -> int:
    """Hash ``content`` under ``parent_path`` to a non-negative 63-bit id. The id modulo ``NUM_KINDS`` is ``kind``."""
    return (xxh3_64_intdigest(content.encode(), parent_path) >> 3) * NUM_KINDS + kind


@dataclass(eq=False)
class Element:
    tag: str
    path: int
    parent: "Element | None"
    is_furniture: bool = False
    in_article: bool = False
    holds_landmark: bool = False
    chars: int = 0

    @property
    def is_named(self) -> bool:
        """Whether a class, id or role is part of this element's path."""
        return self.parent is not None and self.path != token(
            self.parent.path, self.tag, OPEN
        )

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class Event(NamedTuple):
    """The start or end of an element, or a block of text directly inside it."""

    kind: int
    element: Element
    text: str = ""
    link_chars: int = 0

    @property
    def token(self) -> int:
        return (
            token(self.element.path, self.text, TEXT)
            if self.kind == TEXT
            else self.element.path + self.kind
        )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name: double or single or unquoted
        for name, double, single, unquoted in _ATTRIBUTE_PATTERN.findall(source.lower())
    }


class ParsedPage:
    """A parsed HTML page, with its ``events`` in document order and its declared ``language`` tag, if any."""

    def __init__(self, html: str):
        self.language: str | None = None
        self._current = Element("", OPEN, None)
        self.events = [Event(OPEN, self._current)]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._read(html.replace(_LINE_BREAK, "").removeprefix("\N{BYTE ORDER MARK}"))
        while self._current:
            self._close()
        self.events = list(self._without_furniture())

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = (
                    position
                    if attributes.endswith("/")
                    else end_match.end() if end_match else len(html)
                )
            elif tag:
                self._start_tag(tag, attributes)
        self._add_text(html[position:])

    def _add_text(self, source: str) -> None:
        self._parts.append(
            text := unescape(
                _OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", source)
            )
        )
        self._link_chars += len(text.strip()) if self._in_link else 0

    def _start_tag(self, tag: str, source: str) -> None:
        attributes = _parse_attributes(source) if source else {}
        if tag in ("html", "head", "body"):
            self.language = (
                self.language or attributes.get("lang") or attributes.get("xml:lang")
            )
        elif tag == "meta" and attributes.get("http-equiv") == "content-language":
            self.language = self.language or attributes.get("content")
        elif tag == "br":
            self._parts.append(_LINE_BREAK)
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS or not (
            tag in _VOID_TAGS or source.endswith(('"/', "'/", " /")) or source == "/"
        ):
            self._open(tag, attributes)

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        identifiers = ""
        keywords = []
        is_boilerplate = tag in _BOILERPLATE_TAGS
        if attributes:
            identifiers = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            identifiers = _SERIAL_NUMBER_PATTERN.sub(
                "", _DESCRIPTIVE_CLASS_PATTERN.sub("", identifiers)
            )
            keywords = _LETTERS_PATTERN.findall(identifiers)
            is_hidden = (
                "hidden" in attributes
                or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
            )
            is_boilerplate |= is_hidden or (
                tag in _BLOCK_TAGS and not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            )
        if tag in _BLOCK_TAGS:
            while self._current.tag == "p" or self._current.tag in _CLOSED_BY.get(
                tag, ()
            ):
                self._close()
            self._end_block()
        elif not (is_boilerplate or self._open_tags[tag]):
            self._in_link |= tag == "a"
            return
        parent = self._current
        is_article = tag == "article" or "articlebody" in keywords
        is_boilerplate |= (tag == "header" or "header" in keywords) and not (
            parent.in_article or self._open_tags["main"]
        )
        path = token(parent.path, " ".join([tag, *identifiers.split()]), OPEN)
        self._current = Element(
            tag,
            path,
            parent,
            is_boilerplate,
            parent.in_article or is_article,
            tag in ("h1", "main"),
        )
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self.events.append(Event(OPEN, self._current))
        else:
            self._parts.append(self._current)

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()
        self._in_link &= tag != "a"

    def _close(self) -> Element:
        element = self._current
        if element.tag in _BLOCK_TAGS or not element.parent:
            self._end_block()
            self.events.append(Event(CLOSE, element))
        else:
            # Drop inline boilerplate, such as a button, without splitting the surrounding line.
            while self._parts and self._parts.pop() is not element:
                pass
        self._open_tags[element.tag] -= 1
        self._current = element.parent
        if element.parent:
            element.parent.chars += element.chars
            element.parent.holds_landmark |= element.holds_landmark
        return element

    def _end_block(self) -> None:
        if not self._parts or any(isinstance(part, Element) for part in self._parts):
            return
        for paragraph in _PARAGRAPH_BREAK_PATTERN.split("".join(self._parts)):
            if text := " ".join(paragraph.replace(_LINE_BREAK, " ").split()):
                link_chars = min(self._link_chars, len(text))
                self.events.append(Event(TEXT, self._current, text, link_chars))
                self._current.chars += len(text) - link_chars
                self._link_chars -= link_chars
        self._parts, self._link_chars = [], 0

    def _without_furniture(self) -> Iterator[Event]:
        """Filter out boilerplate elements, except page wrappers with an ``h1`` or ``main`` and most of the text."""
        page_chars = self.events[0].element.chars
        skipped = None
        for event in self.events:
            element = event.element
            if skipped:
                skipped = (
                    None if event.kind == CLOSE and element is skipped else skipped
                )
            elif element.is_furniture and not (
                element.holds_landmark and 2 * element.chars > page_chars
            ):
                skipped = element
            else:
                yield event


def build_outline(html: str) -> bytes:
    """Parse a page into a compact outline of serialized events, which can be shuffled instead of the full HTML."""
    return serialize_events(ParsedPage(html).events)


def serialize_events(events: list[Event]) -> bytes:
    """Serialize parsed events to compressed JSON, the format returned by ``build_outline``."""

    def encode_event(event: Event) -> tuple:
        element = event.element
        fields = {
            OPEN: (element.tag, element.path, element.in_article, element.chars),
            TEXT: event[2:],
            CLOSE: (),
        }
        return event.kind, *fields[event.kind]

    return zstandard.compress(
        json.dumps(list(map(encode_event, events)), ensure_ascii=False).encode()
    )


def deserialize_events(outline: bytes) -> list[Event]:
    """Reconstruct events from the output of ``build_outline`` or ``serialize_events``."""
    events, current = [], None
    for kind, *fields in json.loads(zstandard.decompress(outline)):
        if kind == OPEN:
            tag, path, in_article, chars = fields
            current = Element(tag, path, current, in_article=in_article, chars=chars)
        events.append(
            Event(kind, current, *fields) if kind == TEXT else Event(kind, current)
        )
        if kind == CLOSE:
            current = current.parent
    return events
