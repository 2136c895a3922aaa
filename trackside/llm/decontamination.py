"""Detect benchmark contamination in documents, including reordered or lightly edited passages.

Documents and benchmark items are joined on shared n-grams of ``min_match`` words (the ``seed`` column), and each
candidate pair is aligned by greedy string tiling. A pair matches if its tiles cover enough of the item or any single
tile is long enough. Two lossless optimisations keep the join small. A fixed-size Bloom filter drops text with no shared
n-gram before the shuffle. Prefix filtering excludes an item's most frequent n-grams from the join, provided they could
not produce a match on their own, so that boilerplate phrases do not cause a join explosion.
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm.batches import flat_map_rows
from trackside.llm.documents import (
    document_key,
    id_of,
    unique_column_name,
    text_column,
    join_document_results,
)
from trackside.llm.tiling import greedy_tiles, window_hashes, word_hashes
from trackside.operators.groups import salted_join_groups
from trackside.session import materialize

MIN_MATCH = 5
MIN_COVERAGE = 0.5
MIN_RUN = 13

_WORD_PATTERN = re.compile(r"\w+")
# The Bloom filter has 2 ** 21 cells of 64 bits (16 MiB). Each n-gram sets three bits in a single cell.
_CELL_BITS = 21
_BIT_SHIFTS = (24, 30, 36)
# Separates non-contiguous passages in an excerpt. Never matches a word.
_GAP_TOKEN = ""


def tokenize_words(text: str) -> list[str]:
    """Split text into alphanumeric words after NFKC normalisation and case folding."""
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def _hash_item_ngrams(text: str, min_match: int) -> Iterator[tuple]:
    words = tokenize_words(text)
    yield words, window_hashes(word_hashes(words), min_match).view(np.int64)


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    ngrams = items.select(F.explode("seeds").alias("seed"))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    populated_cells = (
        ngrams.groupBy(F.shiftrightunsigned("seed", 64 - _CELL_BITS))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    bloom_filter = np.zeros(2**_CELL_BITS, np.int64)
    bloom_filter[populated_cells[0].to_numpy()] = populated_cells[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_candidate_excerpt(
    text: str, bloom_filter: np.ndarray, min_match: int
) -> Iterator[tuple]:
    """Yield the n-gram hashes that pass the Bloom filter, if any, with the words they cover and their positions."""
    words = tokenize_words(text)
    ngram_hashes = window_hashes(word_hashes(words), min_match)
    cells = bloom_filter[ngram_hashes >> 64 - _CELL_BITS]
    hits = np.flatnonzero(cells)
    for shift in _BIT_SHIFTS:
        hits = hits[cells[hits] >> (ngram_hashes[hits] >> shift & 63) & 1 == 1]
    if len(hits):
        covered = np.unique(hits[:, None] + np.arange(min_match))
        positions = np.insert(
            covered, np.flatnonzero(np.diff(covered) > 1) + 1, -1
        ).tolist()
        yield np.unique(ngram_hashes[hits]).view(np.int64), [
            words[pos] if pos >= 0 else _GAP_TOKEN for pos in positions
        ], positions


def _min_covered_words(item_words: int, min_coverage: float) -> int:
    return math.ceil(round(item_words * min_coverage, 6))


def _select_candidate_ngrams(
    shared: list[dict],
    item_words: int,
    min_match: int,
    min_coverage: float,
    min_run: int,
) -> Iterator[tuple]:
    """Select the n-grams to join on, so that any text meeting ``min_coverage`` or ``min_run`` contains at least one.

    ``shared`` must be sorted by descending document frequency.
    """
    # ``run_lengths`` stores the length of each run of consecutive skipped n-grams at its first and last start position.
    skipped_positions = set()
    run_lengths = {}
    selected = {}
    for ngram in shared:
        start = ngram["start"]
        new_positions = set(range(start, start + min_match)) - skipped_positions
        left_run = run_lengths.get(start - 1, 0)
        right_run = run_lengths.get(start + 1, 0)
        if (
            len(skipped_positions) + len(new_positions)
            < _min_covered_words(item_words, min_coverage)
            and left_run + min_match + right_run < min_run
        ):
            skipped_positions |= new_positions
            run_lengths[start - left_run] = run_lengths[start + right_run] = (
                left_run + 1 + right_run
            )
        else:
            selected[ngram["seed"]] = ngram["members"]
    return iter(selected.items())


def _match_tiles(
    item: list[str],
    excerpt: list[str],
    places: list[int],
    min_match: int,
    min_coverage: float,
    min_run: int,
) -> Iterator[tuple]:
    tiles = sorted(greedy_tiles(item, excerpt, min_match))
    num_covered = sum(length for _, _, length in tiles)
    if num_covered >= _min_covered_words(len(item), min_coverage) or any(
        length >= min_run for _, _, length in tiles
    ):
        yield num_covered / len(item), [
            (item_start, places[excerpt_start], length)
            for item_start, excerpt_start, length in tiles
        ]


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    min_run: int,
) -> DataFrame:
    """Return each matching pair of document ``key`` and benchmark ``item``, with its ``coverage`` and ``tiles``."""
    thresholds = {
        "min_match": min_match,
        "min_coverage": min_coverage,
        "min_run": min_run,
    }
    item_texts = benchmark.select(
        document_key("item_id").alias("item"), text_column().alias("text")
    ).distinct()
    hash_ngrams = partial(_hash_item_ngrams, min_match=min_match)
    items = materialize(
        flat_map_rows(
            item_texts, ["text"], hash_ngrams, "words array<string>, seeds array<long>"
        )
    )

    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    doc_texts = docs.select(document_key().alias("key"), text_column().alias("text"))
    output_ddl = "seeds array<long>, excerpt array<string>, places array<int>"
    candidate_docs = materialize(
        flat_map_rows(
            doc_texts,
            ["text"],
            lambda text: _extract_candidate_excerpt(
                text, bloom_filter.value, min_match
            ),
            output_ddl,
        )
    )

    doc_ngrams = candidate_docs.select("key", F.explode("seeds").alias("seed"))
    item_ngrams = items.select(
        "item",
        F.size("words").alias("size"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    ngram_counts = item_ngrams.join(
        doc_ngrams.groupBy("seed").agg(F.count("*").alias("members")), "seed"
    )
    ngrams_by_frequency = F.sort_array(
        F.collect_list(F.struct("members", "start", "seed")), asc=False
    )
    shared_ngrams = ngram_counts.groupBy("item", "size").agg(
        ngrams_by_frequency.alias("shared")
    )
    probe_ngrams = materialize(
        flat_map_rows(
            shared_ngrams,
            ["shared", "size"],
            partial(_select_candidate_ngrams, **thresholds),
            "seed long, members long",
        )
    )

    candidate_pairs = (
        salted_join_groups(doc_ngrams, probe_ngrams, ["seed"], "key")
        .select("key", "item")
        .distinct()
    )
    candidate_items = items.drop("seeds").join(
        probe_ngrams.groupBy("item").agg(F.sum("members").alias("members")), "item"
    )
    pairs_with_words = salted_join_groups(
        candidate_pairs.join(candidate_docs.drop("seeds").distinct(), "key"),
        candidate_items,
        ["item"],
        "key",
    ).drop("members")
    output_ddl = "coverage double, tiles array<struct<item_word: int, doc_word: int, words: int>>"
    return flat_map_rows(
        pairs_with_words,
        ["words", "excerpt", "places"],
        partial(_match_tiles, **thresholds),
        output_ddl,
    )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    min_run: int = MIN_RUN,
) -> DataFrame:
    """Return each overlapping pair of ``doc_id`` and ``item_id``, with its ``coverage`` and ``tiles``.

    A pair matches if its tiles cover at least ``min_coverage`` of the item, or it shares ``min_run`` consecutive words.

    Case, punctuation and whitespace are ignored. Texts and items that are null or shorter than ``min_match`` words
    never match. IDs may be null. Both inputs are deduplicated by ID and text. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    id_cols = id_of(F.col("key")).alias("doc_id"), id_of(F.col("item")).alias("item_id")
    return _find_overlaps(docs, benchmark, min_match, min_coverage, min_run).select(
        *id_cols, "coverage", "tiles"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    min_run: int = MIN_RUN,
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched ``item_ids`` and the maximum ``coverage`` to every row of ``docs``.

    Rows with no match in ``find_benchmark_overlaps`` get empty ``item_ids`` and zero coverage. Existing columns with
    the same names are overwritten.
    """
    # Collect structs because collect_set would drop a plain null ID.
    aggregations = F.sort_array(F.collect_set("item")).alias("items"), F.max(
        "coverage"
    ).alias("coverage")
    doc_overlaps = (
        _find_overlaps(docs, benchmark, min_match, min_coverage, min_run)
        .groupBy("key")
        .agg(*aggregations)
    )

    def build_output(overlap: Column) -> Column:
        return F.struct(
            overlap.isNotNull().alias("contaminated"),
            F.coalesce(
                F.array_distinct(F.transform(overlap["items"], id_of)), F.array()
            ).alias("item_ids"),
            F.coalesce(overlap["coverage"], F.lit(0.0)).alias("coverage"),
        )

    return join_document_results(docs, doc_overlaps, build_output)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    min_run: int = MIN_RUN,
) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``find_benchmark_overlaps``, preserving the input columns."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = _find_overlaps(
        docs, benchmark, min_match, min_coverage, min_run
    ).select(F.col("key").alias(key_col))
    return (
        docs.withColumn(key_col, document_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )
