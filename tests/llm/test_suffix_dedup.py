"""Test suffix-array deduplication against brute-force window counts, and suffix order against a plain sort."""

import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, records
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)
from trackside.llm import queries
from trackside.llm.prefix_free import PrefixFreeParser, build_suffix_array
from trackside.llm.suffix_dedup import remove_repeated_strings
from trackside.session import configured

TEXTS = st.text("ab\0", min_size=24, max_size=150).map(str.encode)


def brute_force_dedup(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + window_size])
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = [False] * len(text)
        for start in range(len(text) - window_size + 1):
            if counts[hash(text[start : start + window_size])] > 1:
                duplicate_mask[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield {
            "doc_id": doc_id,
            "kept": retained_bytes,
            "removed": [{"start": run[0], "end": run[-1] + 1} for run in runs],
        }


@given(TEXTS, st.integers(3, 24))
def test_every_window_belongs_to_one_phrase_and_contains_its_trigger(text, window_size):
    parser = PrefixFreeParser(window_size)
    phrases = list(parser.parse(text))
    window_starts = [
        start + offset
        for *_, num_windows, starts in phrases
        for start in starts
        for offset in range(num_windows)
    ]
    assert sorted(window_starts) == list(range(len(text) - window_size + 1))
    assert all(
        trigger_offset + parser.trigger_length <= window_size
        and trigger_offset < parser.max_gap
        for _, _, trigger_offset, *_ in phrases
    )


@given(TEXTS, st.integers(3, 24))
def test_suffix_array_from_dictionary_and_parse_is_sorted(text, window_size):
    parser = PrefixFreeParser(window_size)
    phrases = (
        (start, trigger_offset, count)
        for *_, trigger_offset, count, starts in parser.parse(text)
        for start in starts
    )
    phrase_bounds = [
        (start, start + trigger_offset, start + count + window_size - 1)
        for start, trigger_offset, count in phrases
    ]
    phrase_bounds.sort(key=lambda bounds: text[bounds[1] : bounds[2]])
    heads, tails = (
        pa.array([text[bounds[i] : bounds[i + 1]] for bounds in phrase_bounds])
        for i in (0, 1)
    )
    for trigger_offset, (indices, equal_to_next) in enumerate(
        build_suffix_array(heads, tails, parser)
    ):
        windows = [
            text[phrase_bounds[index][1] - trigger_offset :][:window_size]
            for index in indices
        ]
        assert windows == sorted(windows)
        assert list(equal_to_next) == [
            left == right for left, right in pairwise(windows)
        ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(sample_dir)]
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_removed": len(text.encode()) - len(deduped["kept"]),
            "n_spans": len(deduped["removed"]),
            "kept_sha256": hashlib.sha256(deduped["kept"]).hexdigest(),
        }
        for (doc_id, text), deduped in zip(
            rows, brute_force_dedup(rows, 400), strict=True
        )
    ]
    assert_same_rows(queries.repeated_strings(spark, sample_dir), expected)


@pytest.mark.parametrize(("size", "max_bucket"), [(12, 1000), (17, 3)])
def test_repetitive_texts_with_small_batches_and_oversized_buckets(
    spark, size, max_bucket
):
    rng = random.Random(size)
    rows = [
        (doc_id, "".join(rng.choices(["a", "b", "ab" * 3, "é"], k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = records(
            remove_repeated_strings(documents(spark, rows), size, max_bucket).drop(
                "text"
            )
        )
    assert_same_rows(actual, list(brute_force_dedup(rows, size)))


def test_edge_case_rows_periodic_texts_and_repeats_at_length_threshold(spark):
    at_threshold = prose(20, 200)[:400]
    below_threshold = prose(21, 200)[:399]
    split_text = prose(22, 200)[:400]
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_text,
        split_text[:200],
        split_text[200:],
        "x" * 400,
    ]
    texts += ["y" * 401, "De " * 500 + "por " * 90, prose(23, 100) * 2]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts, 100), *[(8, prose(24, 100))] * 2]
    deduped_rows = records(
        remove_repeated_strings(
            with_conflicting_columns(documents(spark, rows), "kept")
        )
    )
    assert_conflicting_columns_preserved(deduped_rows)
    actual = [
        {name: row[name] for name in ("doc_id", "kept", "removed")}
        for row in deduped_rows
    ]
    assert_same_rows(actual, list(brute_force_dedup(rows, 400)))


def test_empty_table(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()
