"""Per-host template inference using token equivalence classes (Arasu and Garcia-Molina 2003).

A token is a tag or text block, qualified by its DOM path. Its occurrence vector holds its count on each of the host's
pages. Tokens generated by the same part of a template share a vector and form an equivalence class. A frequent class is
valid if its tokens always appear in the same order and nest properly between the tokens of enclosing classes. The valid
classes make up the template, and the gaps between their tokens are its slots.

Vectors are compared by an order-independent hash and classes are validated per page, so no task loads an entire host.
A page's layout is its set of paths, and each layout is assigned only the tokens on those paths. A host can therefore
have any number of layouts, however small a fraction of its pages each one covers.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from trackside.llm.addresses import extract_host
from trackside.llm.batches import flat_map_rows
from trackside.llm.documents import text_column
from trackside.llm.markup import NUM_KINDS, OPEN, TEXT, Event, ParsedPage
from trackside.operators.groups import salted_join_groups, salted_join
from trackside.session import materialize

MIN_PAGES = 3
MIN_SHARE = 0.05

_ROOT_SLOT = -1


def compute_layout_hash(events: list[Event]) -> int:
    """Return a non-negative 63-bit hash of a page's set of paths."""
    return (
        xxh3_64_intdigest(
            repr(sorted({event.element.path for event in events})).encode()
        )
        >> 1
    )


def _extract_page_structure(html: str) -> Iterator[tuple]:
    """Yield a page's layout hash, tokens, prose and link lengths, and the count and path of each distinct token."""
    events = ParsedPage(html).events
    tokens = [event.token for event in events]
    links = [event.link_chars for event in events]
    prose = [len(event.text) - event.link_chars for event in events]
    path_by_token = {
        token: event.element.path for token, event in zip(tokens, events, strict=True)
    }
    yield compute_layout_hash(events), tokens, prose, links, list(
        Counter(tokens).values()
    ), list(path_by_token.values())


def _find_frequent_tokens(
    page_structures: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each frequent ``token`` per ``host``, with its ``vector`` hash and a ``path`` common to all its pages."""
    keyed_pages = page_structures.withColumns(
        {"page": F.xxhash64("tokens"), "tokens": F.array_distinct("tokens")}
    )
    token_counts = F.inline(F.arrays_zip("tokens", "counts", "paths")).alias(
        "token", "count", "path"
    )
    agg_exprs = F.bit_xor(F.xxhash64("page", "count")).alias("vector"), F.count(
        "*"
    ).alias("pages")
    vectors = (
        keyed_pages.select("host", "page", token_counts)
        .groupBy("host", "token", "path")
        .agg(*agg_exprs)
    )
    candidates = materialize(vectors.filter(F.col("pages") >= min_pages))
    open_tags = candidates.filter(F.col("token") % NUM_KINDS == OPEN)
    path_counts = open_tags.select("host", "path", F.col("pages").alias("members"))
    with_path_counts = salted_join_groups(
        candidates, path_counts, ["host", "path"], "token"
    )
    anchors = open_tags.groupBy("host", "vector").agg(F.min("path").alias("anchor"))
    path = F.coalesce(
        "anchor", F.when(F.col("pages") >= min_share * F.col("members"), F.col("path"))
    ).alias("path")
    with_anchors = with_path_counts.join(anchors, ["host", "vector"], "left")
    return materialize(with_anchors.select("host", "token", "vector", path).dropna())


def _aggregate_by_layout(
    layouts: DataFrame, tokens: DataFrame, agg_expr: Column
) -> DataFrame:
    """Join ``tokens`` to each layout's paths and compute ``agg_expr`` per ``host``, ``layout`` and ``members``."""
    paths = layouts.select(
        "host", "layout", "members", F.explode("paths").alias("path")
    )
    return (
        salted_join(paths, tokens, ["host", "path"], "layout")
        .groupBy("host", "layout", "members")
        .agg(agg_expr)
    )


def _extract_token_observations(
    tokens: list[int], prose: list[int], links: list[int], classes: list[tuple]
) -> Iterator[tuple]:
    """Yield statistics for the frequent tokens on one page.

    Each row includes a hash of the token order within the class, whether the class nests properly, the opening token of
    the enclosing class, the token's occurrence count, and the character counts of the slots directly inside it.
    """
    class_by_token = dict(classes)
    tokens_by_class = defaultdict(list)
    for token in dict.fromkeys(filter(class_by_token.__contains__, tokens)):
        tokens_by_class[class_by_token[token]].append(token)
    order_hashes = {
        vector: xxh32_intdigest(repr(order).encode())
        for vector, order in tokens_by_class.items()
    }
    # Only a tag can anchor a class. Text blocks that merely co-occur are duplicated content, not template boilerplate.
    anchored_classes = {
        vector
        for vector, order in tokens_by_class.items()
        if order[0] % NUM_KINDS == OPEN
    }
    seen_counts = Counter()
    parents = {}
    invalid_classes = set()
    open_classes = []
    for token in tokens:
        if (vector := class_by_token.get(token)) in anchored_classes:
            order = tokens_by_class[vector]
            position = seen_counts[vector] % len(order)
            seen_counts[vector] += 1
            if position == 0:
                parents.setdefault(
                    vector,
                    (
                        tokens_by_class[open_classes[-1]][0]
                        if open_classes
                        else _ROOT_SLOT
                    ),
                )
                open_classes.append(vector)
            if token != order[position]:
                invalid_classes.add(vector)
            if position == len(order) - 1:
                invalid_classes.update(open_classes[open_classes.index(vector) + 1 :])
                open_classes.remove(vector)

    tag_stack = []
    content_counts = Counter()
    boilerplate_counts = Counter()
    link_counts = Counter()
    for token, prose_chars, link_chars in zip(tokens, prose, links, strict=True):
        if token % NUM_KINDS == TEXT:
            (boilerplate_counts if token in class_by_token else content_counts)[
                tag_stack[-1]
            ] += prose_chars
            link_counts[tag_stack[-1]] += link_chars
        elif token % NUM_KINDS == OPEN:
            tag_stack.append(token)
        else:
            tag_stack.pop()
    for token, count in Counter(filter(class_by_token.__contains__, tokens)).items():
        if (vector := class_by_token[token]) in anchored_classes:
            metrics = (
                count,
                content_counts[token],
                boilerplate_counts[token],
                link_counts[token],
            )
            yield token, vector, order_hashes[
                vector
            ], vector not in invalid_classes, parents[vector], *metrics


def _infer_layouts_and_tokens(
    pages: DataFrame, min_pages: int, min_share: float
) -> tuple[DataFrame, DataFrame]:
    """Return the layouts, with their ``paths`` and row counts (``members``), and the tokens of valid classes."""
    host_pages = pages.select(
        extract_host(F.col("url")).alias("host"), text_column("html").alias("html")
    ).dropna()
    schema = "layout long, tokens array<long>, prose array<int>, links array<int>, counts array<int>, paths array<long>"
    parsed = flat_map_rows(host_pages, ["html"], _extract_page_structure, schema)
    page_structures = materialize(
        parsed.groupBy(*parsed.columns).agg(F.count("*").alias("copies"))
    )
    agg_exprs = F.sum("copies").alias("members"), F.first(
        F.array_distinct("paths")
    ).alias("paths")
    layouts = materialize(page_structures.groupBy("host", "layout").agg(*agg_exprs))
    frequent_tokens = _find_frequent_tokens(page_structures, min_pages, min_share)
    class_map = F.map_from_entries(F.collect_list(F.struct("token", "vector"))).alias(
        "classes"
    )
    layout_classes = materialize(
        _aggregate_by_layout(layouts, frequent_tokens, class_map)
    )
    token_sequences = page_structures.drop("counts", "paths", "copies")
    with_classes = salted_join_groups(
        token_sequences, layout_classes, ["host", "layout"], "tokens"
    ).drop("layout", "members")
    sum_columns = ("occurrences", "fresh", "stock", "linked")
    schema = f"token long, vector long, order long, nests boolean, parent long, {' long, '.join(sum_columns)} long"
    observations = flat_map_rows(
        with_classes,
        ["tokens", "prose", "links", "classes"],
        _extract_token_observations,
        schema,
    )
    token_stats = observations.groupBy("host", "token", "vector").agg(
        (F.bool_and("nests") & (F.min("order") == F.max("order"))).alias("valid"),
        F.min("parent").alias("parent"),
        F.count("*").alias("pages"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return layouts, token_stats.filter("valid").drop("valid").join(
        frequent_tokens, ["host", "token", "vector"]
    )


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer the template tokens of each ``host`` from all of its distinct pages.

    Each row has a ``token``, the ``vector`` identifying its class, the opening token of the ``parent`` class, counts of
    ``pages`` and ``occurrences``, and character counts for its slots: page-specific prose (``fresh``), boilerplate
    (``stock``) and link text (``linked``). A class must appear on at least ``min_pages`` pages, regardless of host
    size. Text whose class has no tag counts as boilerplate only if it also appears on at least ``min_share`` of the
    pages with its path, which excludes republished articles.
    """
    return _infer_layouts_and_tokens(pages, min_pages, min_share)[1].drop("path")


def build_layout_templates(
    pages: DataFrame, entry_expr: Column, min_pages: int, min_share: float
) -> DataFrame:
    """Return every ``host`` and ``layout`` with its row count (``members``) and its ``template``, or null if none.

    ``template`` collects ``entry_expr`` for each row of ``infer_templates`` that belongs to one of the layout's paths.
    """
    layouts, tokens = _infer_layouts_and_tokens(pages, min_pages, min_share)
    templates = _aggregate_by_layout(
        layouts, tokens, F.collect_list(entry_expr).alias("template")
    )
    return layouts.drop("paths").join(templates, ["host", "layout", "members"], "left")
