"""Tests comparing greedy string tiling with a brute-force reference, and seeded search with all-pairs tiling."""

import random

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
from trackside.llm import decontamination, queries
from trackside.llm.decontamination import tokenize_words
from trackside.llm.tiling import greedy_tiles

WORDS = st.lists(st.sampled_from("ab"), max_size=45)


def reference_tiles(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        longest_match = 0, 0, 0
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                pairs = zip(
                    [*pattern[pattern_start:], None],
                    [*text[text_start:], None],
                    strict=False,
                )
                length = next(
                    offset
                    for offset, (left, right) in enumerate(pairs)
                    if left is None or left != right
                )
                longest_match = (
                    (pattern_start, text_start, length)
                    if length > longest_match[2]
                    else longest_match
                )
        pattern_start, text_start, length = longest_match
        if length < min_match:
            return tiles
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append(longest_match)


@given(WORDS, WORDS, st.integers(1, 6))
def test_rolling_hash_tiling_matches_brute_force(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == reference_tiles(
        pattern, text, min_match
    )


def test_query_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    items = {
        item["item_id"]: " ".join(tokenize_words(item["text"]))
        for item in stored(sample_dir, "benchmark")
    }
    expected = []
    for doc in stored(sample_dir):
        text = " ".join(tokenize_words(doc["text"]))
        matched_ids = sorted(item_id for item_id, item in items.items() if item in text)
        expected_fields = {
            "contaminated": bool(matched_ids),
            "coverage": float(bool(matched_ids)),
            "item_ids": matched_ids,
        }
        expected.append({"doc_id": doc["doc_id"], **expected_fields})
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_leaks(spark, sample_dir), expected)


def test_seeded_search_finds_all_pairs_meeting_coverage_threshold(spark):
    rng = random.Random(0)
    docs, items = (
        [(row_id, " ".join(rng.choices("aaabcde", k=size))) for row_id in range(25)]
        for size in (30, 12)
    )
    expected = []
    for (doc_id, text), (item_id, item) in (
        (doc, item) for doc in docs for item in items
    ):
        tiles = sorted(reference_tiles(item.split(), text.split(), 3))
        if (n_covered := sum(length for *_, length in tiles)) >= 6:
            tile_structs = [
                dict(zip(("item_word", "doc_word", "words"), tile, strict=True))
                for tile in tiles
            ]
            expected.append(
                {
                    "doc_id": doc_id,
                    "item_id": item_id,
                    "coverage": n_covered / 12,
                    "tiles": tile_structs,
                }
            )
    assert 20 < len(expected) < 600
    actual = decontamination.find_benchmark_overlaps(
        documents(spark, docs), documents(spark, items, "item_id"), min_match=3
    )
    assert_same_rows(actual, expected)


def test_flags_13_gram_match_at_any_offset_in_long_item(spark):
    words = [f"w{index}" for index in range(100)]
    ngrams = {
        1000 * size + start: words[start : start + size]
        for size in (12, 13)
        for start in range(101 - size)
    }
    docs = documents(
        spark,
        [
            (doc_id, f"{prose(doc_id)} {' '.join(ngram)} {prose(doc_id + 500)}")
            for doc_id, ngram in ngrams.items()
        ],
    )
    flagged = records(
        decontamination.flag_contaminated(
            docs, documents(spark, [(1, " ".join(words))], "item_id")
        )
    )
    actual = {row["doc_id"]: (row["contaminated"], row["coverage"]) for row in flagged}
    assert actual == {
        doc_id: (True, 0.13) if len(ngram) == 13 else (False, 0.0)
        for doc_id, ngram in ngrams.items()
    }


def test_seeded_search_finds_all_pairs_meeting_only_min_run(spark):
    rng = random.Random(1)
    docs, items = (
        [(row_id, " ".join(rng.choices("aaabcde", k=size))) for row_id in range(25)]
        for size in (14, 40)
    )
    expected = [
        {"doc_id": doc_id, "item_id": item_id}
        for doc_id, text in docs
        for item_id, item in items
        if reference_tiles(item.split(), text.split(), 6)
    ]
    assert 20 < len(expected) < 600
    input_dfs = documents(spark, docs), documents(spark, items, "item_id")
    actual = decontamination.find_benchmark_overlaps(*input_dfs, min_match=3, min_run=6)
    assert_same_rows(actual.select("doc_id", "item_id"), expected)


def test_detects_reordered_passages_and_handles_edge_case_rows(spark):
    words = prose(30, 40).split()
    passages = [" ".join(words[start : start + 8]) for start in range(0, 40, 8)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, ", and so! ".join(reversed(passages)).upper()),
        (21, " then ".join([passages[0]] * 9)),
    ]
    items = [
        (1, prose(30, 40)),
        (1, prose(30, 40)),
        (None, prose(3)),
        (2, prose(1)),
        (3, None),
        (4, "one"),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "coverage")
    benchmark = with_conflicting_columns(documents(spark, items, "item_id"))
    flagged = records(decontamination.flag_contaminated(docs, benchmark))
    assert len(flagged) == len(rows)
    leaks = [
        (row["doc_id"], row["item_ids"], row["coverage"])
        for row in flagged
        if row["contaminated"]
    ]
    assert sorted(leaks, key=repr) == [
        (20, [1], 1.0),
        (4, [None], 1.0),
        (4, [None], 1.0),
        (None, [2], 1.0),
    ]
    clean_rows = records(decontamination.drop_contaminated(docs, benchmark))
    assert_conflicting_columns_preserved(flagged + clean_rows)
    assert (len(clean_rows), list(clean_rows[0])) == (len(rows) - 4, docs.columns)


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, prose(1))])
    assert (
        decontamination.drop_contaminated(docs, documents(spark, [], "item_id")).count()
        == 1
    )
    assert decontamination.flag_contaminated(
        docs.limit(0), docs.toDF("item_id", "text")
    ).isEmpty()
