"""Extracting the article of a web page from the slots of its host's template."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.addresses import extract_host
from trackside.llm.batches import make_row_udf
from trackside.llm.documents import text_column
from trackside.llm.markup import (
    CLOSE,
    NUM_KINDS,
    OPEN,
    TEXT,
    Element,
    Event,
    ParsedPage,
    deserialize_events,
    serialize_events,
)
from trackside.llm.templates import (
    MIN_PAGES,
    MIN_SHARE,
    compute_layout_hash,
    build_layout_templates,
)
from trackside.operators.groups import salted_join_groups
from trackside.session import materialize

# The elements that pages are laid out with. The root has no tag.
_CONTAINER_TAGS = ("", "article", "div", "main", "section", "td")
# The elements that can be a record, and how many tags its class must have. An item with one paragraph is just a list.
_RECORD_TAGS = {"article": 2, "div": 2, "li": 3}
_ARTICLE_BONUS = 4
_MAX_LINK_DENSITY = 0.8
_MAX_BOILERPLATE_RATIO = 0.9
# A text that stands among the article's own is template only if this many pages agree, since fewer can by chance.
_MIN_NOTICE_PAGES = 6
# Pages without a host have no template, and so need not be told apart.
_NO_LAYOUT = -1


class _SlotStats(NamedTuple):
    """What fills the elements of one path, over all pages that a template was deduced from."""

    vector: int | None
    pages: int
    occurrences: int
    fresh: int
    stock: int
    linked: int

    @property
    def repeats(self) -> bool:
        return self.occurrences > self.pages


class _PageExtractor:
    """One page laid over its host's template. Where that is silent, the page's own figures stand in."""

    def __init__(self, events: list[Event], template: Iterable[list[int]]):
        self._events = events
        self._blocks = [event for event in events if event.kind == TEXT]
        self._template = {token: _SlotStats(*figures) for token, *figures in template}
        opened = Counter(event.element.path for event in events if event.kind == OPEN)
        prose, links = Counter(), Counter()
        for block in self._blocks:
            prose[block.element.path] += len(block.text) - block.link_chars
            links[block.element.path] += block.link_chars
        own = {
            path: _SlotStats(None, 1, count, prose[path], 0, links[path])
            for path, count in opened.items()
        }
        self._slots = own | self._template

    def article(self) -> list[str]:
        if not self._blocks:
            return []
        core, body_path = self._core()
        frame = next(
            (
                element
                for element in core.lineage()
                if element.tag in ("article", "main")
            ),
            core,
        )
        in_core = self._inside(core)
        in_frame = self._inside(frame)
        outskirts = (in_frame - in_core) | self._after_body(in_core, body_path)
        wanted = (
            in_frame - self._records(outskirts - set(core.lineage()))
        ) | self._headline(core, in_core)
        body = self._slots[body_path]
        # If the body itself is mostly stock, the host's pages are copies of one article, and repetition proves nothing.
        is_telling = body.fresh >= body.stock
        blocks = (block for block in self._blocks if block.element in wanted)
        return [
            block.text
            for block in blocks
            if not self._is_boilerplate(block, body_path, is_telling)
        ]

    def _core(self) -> tuple[Element, int]:
        """The element whose slots hold the most fresh prose each time that it occurs, and the path of its fullest slot.

        That prefers one article to any number of comments. Among elements of one path, a headline decides, and then
        their prose on this page. A section or named box that the template repeats stands for its container.
        """
        blocks = self._blocks_by_container()
        paths = defaultdict(set)
        for container, own in blocks.items():
            paths[container.path].update(block.element.path for block in own)
        headed = {
            outer
            for block in self._blocks
            if block.element.tag == "h1"
            for outer in block.element.lineage()
        }

        def weight(element: Element) -> tuple[float, bool, int]:
            usual = (
                sum(self._slots[path].fresh for path in paths[element.path])
                / self._slots[element.path].occurrences
            )
            own = [
                len(block.text) - block.link_chars
                for block in blocks[element]
                if block.token not in self._template
            ]
            return (
                usual * (_ARTICLE_BONUS if element.in_article else 1),
                element in headed and len(own) > 1,
                sum(own),
            )

        core = fullest = max(blocks, key=weight)
        while self._slots[core.path].repeats and (
            core.tag == "section" or core.is_named
        ):
            if core.tag == "article" or core in headed:
                break
            core = core.parent
        own_paths = (block.element.path for block in blocks[fullest])
        return core, max(
            own_paths,
            key=lambda path: self._slots[path].fresh + self._slots[path].stock,
        )

    def _blocks_by_container(self) -> dict[Element, list[Event]]:
        """The blocks of each part of the layout. Lists, quotations and repeated boxes of one block are not parts."""
        sizes = Counter(block.element for block in self._blocks)
        for element in (
            event.element
            for event in self._events
            if event.kind == CLOSE and event.element.parent
        ):
            sizes[element.parent] += sizes[element]
        roomy = {element.path for element, size in sizes.items() if size > 1}

        def is_part(element: Element) -> bool:
            return element.tag in _CONTAINER_TAGS and (
                element.path in roomy or not self._slots[element.path].repeats
            )

        blocks = defaultdict(list)
        for block in self._blocks:
            blocks[next(filter(is_part, block.element.lineage()))].append(block)
        return blocks

    def _after_body(self, in_core: set[Element], body_path: int) -> set[Element]:
        """The elements of the core that begin after its last paragraph."""
        opened = [
            event.element
            for event in self._events
            if event.kind == OPEN and event.element in in_core
        ]
        return set(
            takewhile(lambda element: element.path != body_path, reversed(opened))
        )

    def _inside(self, outer: Element) -> set[Element]:
        elements = {outer}
        elements.update(
            event.element for event in self._events if event.element.parent in elements
        )
        return elements

    def _records(self, elements: set[Element]) -> set[Element]:
        """Those of ``elements`` in a repeated class of several tags, as comments and teasers are."""
        tags = Counter(
            slot.vector
            for token, slot in self._template.items()
            if token % NUM_KINDS == OPEN
        )
        records = set()
        for _, element, *_ in self._events:
            slot = self._slots[element.path]
            is_record = slot.repeats and tags[slot.vector] >= _RECORD_TAGS.get(
                element.tag, math.inf
            )
            if element in elements and (is_record or element.parent in records):
                records.add(element)
        return records

    def _headline(self, core: Element, in_core: set[Element]) -> set[Element]:
        """The last top heading before a core that has none."""
        headline = set()
        for kind, element, *_ in self._events:
            if kind == CLOSE and element is core:
                break
            if element.tag == "h1":
                headline = {element}
        return headline - in_core

    def _is_boilerplate(self, block: Event, body_path: int, is_telling: bool) -> bool:
        slot = self._slots[block.element.path]
        constant = self._template.get(block.token)
        if block.element.path == body_path or (
            block.element.tag == "h1" and block.element.in_article
        ):
            return (
                is_telling
                and constant is not None
                and constant.pages >= _MIN_NOTICE_PAGES
            )
        chars = slot.fresh + slot.stock + slot.linked
        is_menu = slot.linked > _MAX_LINK_DENSITY * chars and block.element.tag != "h1"
        return is_menu or (
            is_telling
            and (constant is not None or slot.stock > _MAX_BOILERPLATE_RATIO * chars)
        )


def main_text(page_outline: bytes, template: list[list[int]] | None = None) -> str:
    """The article of one page: its blocks in order, with single spaces inside and an empty line between them."""
    return "\n\n".join(
        _PageExtractor(deserialize_events(page_outline), template or ()).article()
    )


def _parse_layout_and_outline(html: str, host: str) -> tuple[int, bytes]:
    events = ParsedPage(html).events
    return compute_layout_hash(events) if host else _NO_LAYOUT, serialize_events(events)


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Every row of ``pages`` with its article as ``text`` in place of ``html``, by the template of its ``url``'s host.

    The template's constant texts go, and so do the slots outside the article or filled with links or stock phrases.

    Null or empty markup gives an empty text. A page with a null address, or whose host has too few pages, is judged by
    itself. Repeated pages count once towards the template, and each gets its text. A column named ``text`` is replaced,
    and an empty table gives an empty one.
    """
    templates = build_layout_templates(
        pages, F.array("token", *_SlotStats._fields), min_pages, min_share
    )
    host = F.coalesce(extract_host(F.col("url")), F.lit("")).alias("host")
    hostless = pages.select(host, F.lit(_NO_LAYOUT).alias("layout")).filter(
        F.col("host") == ""
    )
    counted = hostless.groupBy("host", "layout").agg(F.count("*").alias("members"))
    layouts = materialize(templates.unionByName(counted, allowMissingColumns=True))
    outlined = make_row_udf(_parse_layout_and_outline, "layout long, html binary")(
        text_column("html"), "host"
    )
    hosted = pages.select(host, "html", F.struct("*").dropFields("html").alias("page"))
    # If the layout could be null, the join would filter on it, and read every page once more to do so.
    layout = F.coalesce("html.layout", F.lit(_NO_LAYOUT)).alias("layout")
    packed = hosted.withColumn("html", outlined).select(
        "host", layout, "html.html", "page"
    )
    laid_over = salted_join_groups(
        packed, layouts, ["host", "layout"], spread_by=F.to_json("page")
    )
    text = make_row_udf(main_text, "string")("html", "template")
    return laid_over.select(F.col("page").withField("text", text).alias("page")).select(
        "page.*"
    )
