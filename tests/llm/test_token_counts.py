"""Test token counts against the tokenizer library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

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
from trackside.llm.tables import tokenizer_path
from trackside.llm.token_counts import TokenCounter, count_tokens

EDGE_CASE_FRAGMENTS = [
    *"''  \n\t \x1c\x85sdtmlreva1.é😀՘",
    "'ll",
    "'re",
    "'S",
    "<|endoftext|>",
    "<|",
    "aaa",
    "the",
]
TEXTS = st.lists(
    st.one_of(
        st.text(),
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter.load(path)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=1500)
@given(texts=TEXTS)
def test_batch_counts_match_tokenizer_library(counter, library_count, texts):
    assert counter.count(pa.array(["skipped", *texts])[1:]).tolist() == list(
        map(library_count, texts)
    )


def test_query_matches_tokenizer_library(spark, sample_dir, library_count):
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 512,
        }
        for doc in stored(sample_dir)
        for count in [library_count(doc["text"])]
    ]
    assert_same_rows(queries.document_tokens(spark, sample_dir), expected)


def test_edge_case_rows_and_very_long_pre_tokens(spark, path, library_count):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (8, "a" * 50_001),
        (9, prose(1, 5000).replace(" ", "")),
        (10, " " * 9999 + "=" * 777),
    ]
    actual = records(
        count_tokens(with_conflicting_columns(documents(spark, rows), "n_tokens"), path)
    )
    assert_conflicting_columns_preserved(actual)
    assert [row["n_tokens"] for row in actual] == [
        library_count(text) for _, text in rows
    ]


def test_empty_table(spark, path):
    assert count_tokens(documents(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.load(tokenizer_path(queries.PACKING_TOKENIZER))
