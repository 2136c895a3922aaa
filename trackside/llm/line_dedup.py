"""Corpus-wide deduplication of lines and passages by hashing normalised text units.

Units are lines and the sentences within them. A passage that was embedded in other sentences or re-wrapped shares
neither with its source, so minimizers (content-defined word n-grams) are also used as units.

Units are grouped by digest across the corpus, and only the first occurrence in each group is joined back to its
document. All other units are duplicates. This avoids skew: even a line found in a third of all documents is partially
aggregated before the shuffle and never joined back to every occurrence.

A short line can match a sentence, or one other line, by coincidence. Short lines are therefore also grouped and counted
separately, and both occurrences are returned when there are exactly two.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, compress, groupby, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh32_intdigest

from trackside.llm.batches import flat_map_rows, make_row_udf
from trackside.llm.documents import document_key, unique_column_name, text_column, join_document_results

MIN_LINE_CHARS = 20
MIN_PASSAGE_CHARS = 100
GUARANTEED_MATCH_WORDS = 50

_LINE_PATTERN = re.compile(r"\S(?:[^\n]*\S)?")
_SENTENCE_BOUNDARY_PATTERN = re.compile(r"[.!?。！？](\s+)")
_LINE_END_PATTERN = re.compile(r"[^\S\n]*\n?")
# Hash lookup table for code points up to just past the last Unicode whitespace character. Whitespace maps to zero.
# The low 32 bits are reserved for positions.
_CHARACTER_HASHES = np.array(
    [0 if char.isspace() else xxh32_intdigest(char.casefold().encode()) << 32 for char in map(chr, range(0x3002))],
    np.uint64,
)
_POSITION_MASK = np.uint64(2**32 - 1)
_SHORT_LINE_SEED = 2
_RESULT_SCHEMA = "text string, removed array<struct<start: long, end: long>>"

Span = tuple[int, int]


def _split_lines(text: str) -> Iterator[tuple[Span, list[Span]]]:
    """Yield the trimmed span of each non-blank line, with its trimmed sentence spans if it has more than one."""
    for line in _LINE_PATTERN.finditer(text):
        boundaries = [pos for gap in _SENTENCE_BOUNDARY_PATTERN.finditer(text, *line.span()) for pos in gap.span(1)]
        sentences = zip([line.start(), *boundaries[1::2]], [*boundaries[::2], line.end()], strict=True)
        yield line.span(), list(sentences) if boundaries else []


def _select_minimizer_spans(text: str, sure_words: int) -> Iterator[tuple[int, Span]]:
    """Return possibly overlapping minimizer spans of ``sure_words // 2 + 1`` words, with negative unit ids.

    Each window of ``sure_words`` consecutive words selects its n-gram with the lowest hash. Two occurrences of a
    passage that long therefore share a minimizer, regardless of the surrounding text.
    """
    hashes = _CHARACTER_HASHES.take(np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32), mode="clip")
    in_word, ngram_size = hashes != 0, sure_words // 2 + 1
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    if len(word_boundaries) < 2 * sure_words:
        return iter(())
    prefix_sums, ends = hashes.cumsum(out=hashes), word_boundaries[2 * ngram_size - 1 :: 2]
    starts = word_boundaries[: 2 * len(ends) : 2]
    minima, window_size = prefix_sums[ends] - prefix_sums[starts] | np.arange(len(ends), dtype=np.uint64), 1
    while step := min(window_size, sure_words - ngram_size + 1 - window_size):
        minima, window_size = np.minimum(minima[:-step], minima[step:]), window_size + step
    selected = np.zeros(len(ends), bool)
    selected[minima & _POSITION_MASK] = True
    spans = list(zip(starts[selected].tolist(), ends[selected].tolist(), strict=True))
    return enumerate(spans, -len(spans))


def normalise(unit: str) -> str:
    """Normalise a unit for comparison: apply NFKC, casefold and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _hash_units(text: str, sure_words: int, min_line_chars: int = MIN_LINE_CHARS) -> Iterator[tuple[bytes, int, bool]]:
    """Yield ``(digest, unit_id, is_short)`` for the first occurrence of each distinct unit in ``text``.

    Every short line yields an extra record with ``is_short`` set, a separately seeded digest, and the unit id that
    follows its sentences.
    """
    first_seen, casefolded = {}, text.casefold().replace("\n", " ")
    # Fast path: most texts can be normalised as a whole because their character offsets do not change.
    can_slice = len(casefolded) == len(text) and casefolded.isprintable() and unicodedata.is_normalized("NFKC", text)
    units, short_line_ids = [], set()
    for line, sentences in _split_lines(text):
        units += line, *sentences
        if line[1] - line[0] < min_line_chars:
            short_line_ids.add(len(units))
            units.append(line)
    for unit_id, (start, end) in chain(enumerate(units), _select_minimizer_spans(text, sure_words)):
        unit = casefolded[start:end]
        if not can_slice or "  " in unit:
            unit = normalise(text[start:end])
        if unit_id in short_line_ids:
            yield xxh3_128_digest(unit.encode(), _SHORT_LINE_SEED), unit_id, True
        else:
            # Minimizers use a separate seed so that one spanning exactly a sentence is not a duplicate of itself.
            first_seen.setdefault(xxh3_128_digest(unit.encode(), unit_id < 0), unit_id)
    yield from zip(first_seen, first_seen.values(), repeat(False))


def _find_duplicate_spans(text: str, keep_ids: set[int], min_line_chars: int, min_passage_chars: int) -> Iterator[Span]:
    """Yield, in order, the duplicate lines and runs of duplicate units too long or frequent to be coincidental."""
    segments, unit_id = [], 0
    for line, sentences in _split_lines(text):
        is_short, next_id = line[1] - line[0] < min_line_chars, unit_id + 1 + len(sentences)
        if unit_id in keep_ids and sentences:
            segments += [(unit_id + offset not in keep_ids, False, span) for offset, span in enumerate(sentences, 1)]
        else:
            segments.append((unit_id not in keep_ids, not (is_short and next_id in keep_ids), line))
        unit_id = next_id + is_short
    for is_duplicate, group in groupby(segments, key=lambda segment: segment[0]):
        if is_duplicate:
            _, individually_removable, spans = zip(*group, strict=True)
            if sum(end - start for start, end in spans) >= min_passage_chars:
                yield spans[0][0], spans[-1][1]
            else:
                yield from compress(spans, individually_removable)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort ``spans`` and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _include_separators(text: str, spans: Iterable[Span]) -> list[Span]:
    """Extend each span over the whitespace or newline its removal would leave behind, merging adjacent spans."""
    extended = []
    for start, end in spans:
        end = _LINE_END_PATTERN.match(text, end).end()
        ends_line = text[end - 1] == "\n"
        if ends_line or end == len(text):
            while start and text[start - 1] != "\n" and text[start - 1].isspace():
                start -= 1
            if ends_line and start and text[start - 1] != "\n":
                end -= 1
        if extended and extended[-1][1] >= start:
            start = extended.pop()[0]
        if end == len(text) and not ends_line and text[start - 1 : start] == "\n":
            start -= 1
        extended.append((start, end))
    return extended


def _remove_duplicate_spans(text: str, units: list[int] | None, sure_words: int = GUARANTEED_MATCH_WORDS, **lengths: int) -> tuple[str, list[Span]]:
    keep_ids = set(units or ())
    duplicate_ngrams = (span for unit_id, span in _select_minimizer_spans(text, sure_words) if unit_id not in keep_ids)
    removed = _include_separators(text, _merge_spans(chain(_find_duplicate_spans(text, keep_ids, **lengths), duplicate_ngrams)))
    boundaries = [0, *(pos for span in removed for pos in span), len(text)]
    return "".join(text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)), removed


def _find_first_occurrences(docs: DataFrame, min_line_chars: int, sure_words: int) -> DataFrame:
    """Return, per ``key``, the ids of ``units`` that are first occurrences or short lines occurring exactly twice."""
    texts_df = docs.select(document_key().alias("key"), text_column().alias("text"))
    hash_units = partial(_hash_units, sure_words=sure_words, min_line_chars=min_line_chars)
    units = flat_map_rows(texts_df, ["text"], hash_units, "digest binary, unit int, is_short boolean")
    location, is_short = F.struct("key", "unit"), F.col("is_short")
    grouped_df = units.groupBy("digest").agg(
        F.min(location).alias("first"), F.max(F.when(is_short, location)).alias("last"), F.count_if(is_short).alias("lines")
    )
    occurrences = F.when(F.col("lines") == 2, F.array("first", "last")).otherwise(F.array("first"))
    return grouped_df.select(F.inline(occurrences)).groupBy("key").agg(F.collect_list("unit").alias("units"))


def _deduplicate_text(occurrences: Column, min_line_chars: int, min_passage_chars: int, sure_words: int) -> Column:
    deduplicate = partial(_remove_duplicate_spans, min_line_chars=min_line_chars, min_passage_chars=min_passage_chars, sure_words=sure_words)
    return make_row_udf(deduplicate, _RESULT_SCHEMA)(text_column(), occurrences["units"])


def dedup_lines(
    docs: DataFrame,
    min_line_chars: int = MIN_LINE_CHARS,
    min_passage_chars: int = MIN_PASSAGE_CHARS,
    sure_words: int = GUARANTEED_MATCH_WORDS,
) -> DataFrame:
    """Deduplicate lines and passages in ``text`` and add the spans ``removed`` from the original. Keeps all rows.

    Occurrences are ordered by ``doc_id``, then position, and the first is kept. A later one is removed if it is a whole
    line or part of a run of duplicates of at least ``min_passage_chars``. Outside such runs, a line shorter than
    ``min_line_chars`` is only compared with whole lines, and is treated as coincidental if it occurs exactly twice. A
    duplicate passage of at least ``sure_words`` words is removed wherever it appears, leaving fewer than half that many
    words at either end. Spans are zero-based, end-exclusive code point offsets and include the redundant separator.

    Null text becomes an empty string. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text count as one document and all get its result. An existing ``removed`` column is
    replaced. Empty input returns an empty DataFrame.
    """
    lengths = min_line_chars, min_passage_chars, sure_words
    first_occurrences_df = _find_first_occurrences(docs, min_line_chars, sure_words)
    return join_document_results(docs, first_occurrences_df, lambda occurrences: _deduplicate_text(occurrences, *lengths))


def drop_duplicate_lines(
    docs: DataFrame,
    min_line_chars: int = MIN_LINE_CHARS,
    min_passage_chars: int = MIN_PASSAGE_CHARS,
    sure_words: int = GUARANTEED_MATCH_WORDS,
) -> DataFrame:
    """Deduplicate ``text`` like ``dedup_lines``, but add no column and drop rows that contained only duplicates."""
    temp_col = unique_column_name(docs, "cut")

    def build_result(occurrences: Column) -> Column:
        return F.struct(_deduplicate_text(occurrences, min_line_chars, min_passage_chars, sure_words).alias(temp_col))

    def should_keep(result: Column) -> Column:
        return (F.size(result["removed"]) == 0) | result["text"].rlike(r"\S")

    # Filter with explode: a row filter would be pushed down through the projection and run the UDF twice per text.
    filtered_result = F.explode(F.filter(F.array(temp_col), should_keep))
    deduplicated_df = join_document_results(docs, _find_first_occurrences(docs, min_line_chars, sure_words), build_result).withColumn(temp_col, filtered_result)
    return deduplicated_df.withColumn("text", F.col(temp_col)["text"]).drop(temp_col)
