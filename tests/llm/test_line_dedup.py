"""Tests that line and passage deduplication keeps first occurrences and reports the exact spans removed."""

from textwrap import fill

from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import records
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)
from trackside.llm import line_dedup, queries

NOTICE = "Subscribe to our weekly newsletter."
PASSAGE = " ".join(f"{prose(seed, 12)}." for seed in range(50, 55))


def remove_spans(text, spans):
    removed_offsets = {offset for start, end in spans for offset in range(start, end)}
    return "".join(
        char for offset, char in enumerate(text) if offset not in removed_offsets
    )


def get_removed_spans(row):
    return [(span["start"], span["end"]) for span in row["removed"]]


def test_query_keeps_only_first_occurrence_of_long_lines(spark, sample_dir):
    results = {
        row["doc_id"]: row for row in records(queries.repeated_lines(spark, sample_dir))
    }
    seen = set()
    for doc in sorted(stored(sample_dir), key=lambda row: row["doc_id"]):
        result, allowed_lines = results.pop(doc["doc_id"]), []
        assert remove_spans(doc["text"], get_removed_spans(result)) == result["text"]
        assert result["n_removed"] == len(doc["text"]) - len(result["text"])
        for line in doc["text"].split("\n"):
            if len(line) < line_dedup.MIN_LINE_CHARS or line.lower() not in seen:
                allowed_lines.append(line)
            seen.add(line.lower())
        intact_lines = [
            line
            for line in result["text"].split("\n")
            if line in doc["text"].split("\n")
        ]
        assert all(
            intact_lines.count(line) <= allowed_lines.count(line)
            for line in intact_lines
        )
    assert not results


def test_preserves_first_occurrences_and_short_matches(spark):
    cases = {
        9: (f"Nine has this.\n  {NOTICE.upper()}\r\nYes.", "Nine has this.\nYes."),
        1: (
            f"{NOTICE}\nYes.\nOnly in the first.\n{NOTICE}",
            f"{NOTICE}\nYes.\nOnly in the first.",
        ),
        2: (f"Intro 😀 two. {PASSAGE} Outro two.",) * 2,
        3: (
            f"Intro 😀 three. {PASSAGE} Outro three.\nLast.",
            "Intro 😀 three. Outro three.\nLast.",
        ),
        4: (f"Four.\n{PASSAGE}\nEnd of four.", "Four.\nEnd of four."),
        5: (f"Five says. {PASSAGE}\nEnd of five.", "Five says.\nEnd of five."),
        6: (f"Six quotes a sentence. {NOTICE} And goes on.",) * 2,
        7: (NOTICE.replace(" ", "  "), ""),
    }
    actual = records(
        line_dedup.dedup_lines(
            documents(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
        )
    )
    assert {row["doc_id"]: row["text"] for row in actual} == {
        doc_id: text for doc_id, (_, text) in cases.items()
    }
    assert all(
        remove_spans(cases[row["doc_id"]][0], get_removed_spans(row)) == row["text"]
        for row in actual
    )


@given(st.text("ab. \n\r", max_size=40), st.lists(st.integers(0, 20)))
def test_spans_are_sorted_disjoint_and_match_removed_text(text, first_occurrences):
    deduped_text, spans = line_dedup._remove_duplicate_spans(
        text, first_occurrences, min_line_chars=2, min_passage_chars=4
    )
    boundaries = [offset for span in spans for offset in span]
    assert boundaries == sorted(set(boundaries))
    assert remove_spans(text, spans) == deduped_text


@given(
    st.text("ab. \n\r\u3000😀", max_size=60),
    st.lists(st.integers(-20, 20)),
    st.integers(1, 7),
)
def test_spans_match_removed_text_when_soft_lines_overlap_other_units(
    text, first_occurrences, guaranteed_match_words
):
    deduped_text, spans = line_dedup._remove_duplicate_spans(
        text,
        first_occurrences,
        guaranteed_match_words,
        min_line_chars=2,
        min_passage_chars=4,
    )
    boundaries = [offset for span in spans for offset in span]
    assert boundaries == sorted(set(boundaries))
    assert remove_spans(text, spans) == deduped_text


@given(st.text("aBé. \nßΣ", max_size=60))
def test_hashes_match_for_whole_text_and_per_unit_normalization(text):
    assert list(line_dedup._hash_units(text, 4)) == list(
        line_dedup._hash_units(f"{text}\t", 4)
    )


def test_deduplicates_unpunctuated_passages_regardless_of_offset_or_wrapping(spark):
    def make_unique_words(prefix, count):
        return [f"{prefix}x{index}" for index in range(count)]

    passages = {size: make_unique_words(f"p{size}", size) for size in (50, 51, 64, 300)}
    texts = {}
    for size, passage in passages.items():
        for copy_index in range(20):
            doc_id = 100 * size + copy_index
            words = [
                *make_unique_words(f"é{doc_id}", 3 * copy_index + 1),
                *passage,
                *make_unique_words(f"z{doc_id}", 40 - copy_index),
            ]
            texts[doc_id] = (
                fill(" ".join(words).upper(), 50 + copy_index)
                if copy_index % 2
                else " ".join(words)
            )
    for row in records(line_dedup.dedup_lines(documents(spark, list(texts.items())))):
        (size, copy_index), words = divmod(row["doc_id"], 100), set(
            texts[row["doc_id"]].lower().split()
        )
        removed_words = words - set(row["text"].lower().split())
        assert len(removed_words) > 25 if copy_index else not removed_words
        assert not copy_index or set(passages[size][24:-24]) <= removed_words <= set(
            passages[size]
        )


def test_sentence_of_soft_line_length_does_not_match_itself(spark):
    rows = [
        (doc_id, " ".join(f"{prose(50 * doc_id + index, 26)}." for index in range(50)))
        for doc_id in range(5)
    ]
    assert not any(
        row["removed"]
        for row in records(line_dedup.dedup_lines(documents(spark, rows)))
    )


def test_line_shared_by_all_documents_is_kept_once(spark):
    rows = [(doc_id, f"{prose(doc_id)}\n{NOTICE}") for doc_id in range(300, 0, -1)]
    actual = records(line_dedup.dedup_lines(documents(spark, rows)))
    assert [row["doc_id"] for row in actual if row["text"] != prose(row["doc_id"])] == [
        1
    ]


def test_keeps_first_standalone_occurrence_of_frequent_short_line(spark):
    cases = {
        doc_id: (
            f"{prose(doc_id)}\n{'READ  ON.' if doc_id % 2 else 'Read on.'}",
            prose(doc_id),
        )
        for doc_id in range(40, 10, -1)
    }
    cases |= {
        1: ("One has it as a sentence. Read on. Alone.",) * 2,
        2: ("Two.\nRead on.\nAlone.",) * 2,
        3: (
            "Top. Up.\nThree.\nTop. Up.\nStill three.\nTop. Up.",
            "Top. Up.\nThree.\nStill three.",
        ),
        4: ("No.\nFour.\nNo.\nShare",) * 2,
        5: ("Share\nFive.", "Five."),
        6: ("Share", ""),
    }
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
    expected = {doc_id: text for doc_id, (_, text) in cases.items()}
    assert {
        row["doc_id"]: row["text"] for row in records(line_dedup.dedup_lines(docs))
    } == expected
    del expected[6]
    assert dict(line_dedup.drop_duplicate_lines(docs).collect()) == expected


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS), "removed")
    deduped_rows = records(line_dedup.dedup_lines(docs))
    filtered_rows = records(line_dedup.drop_duplicate_lines(docs))
    assert len(deduped_rows) == len(EDGE_CASE_DOCUMENTS)
    assert [(row["doc_id"], row["text"]) for row in deduped_rows if row["removed"]] == [
        (None, "")
    ]
    assert_conflicting_columns_preserved(deduped_rows + filtered_rows)
    assert list(filtered_rows[0]) == docs.columns
    expected = [
        (doc_id, text or "")
        for doc_id, text in EDGE_CASE_DOCUMENTS
        if (doc_id, text) != (None, prose(2))
    ]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in filtered_rows), key=repr
    ) == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    assert line_dedup.dedup_lines(documents(spark, [])).isEmpty()
