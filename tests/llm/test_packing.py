"""Test packing: subset sums match exhaustive search, and token ids round-trip exactly through the chunks."""

import struct
import zlib
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.by_hand import grouped
from tests.comparing import records
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    documents,
    stored,
    with_conflicting_columns,
)
from trackside.llm import packing, queries
from trackside.llm.bin_slack import solve_subset_sum, plan_packing
from trackside.llm.encoding import Encoder
from trackside.llm.tables import tokenizer_path

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=5)
EDGE_CASE_FRAGMENTS = st.sampled_from([*"  \nsTİΣ'.1\u0301", "'ll", "<|endoftext|>"])
LATIN_TEXTS = st.lists(
    st.one_of(EDGE_CASE_FRAGMENTS, st.characters(max_codepoint=0x24F)), max_size=8
).map("".join)


def total(counts):
    return sum(length * count for length, count in counts.items())


def expected_token_ids(texts, tokenizer_name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def validated_sequence_lengths(chunks, capacity):
    """Return the length of each sequence, asserting that its chunks are contiguous and fit within ``capacity``."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    assert max(lengths.values()) <= capacity
    return lengths


@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_minimizes_slack(available, capacity):
    all_counts = product(*(range(count + 1) for count in available.values()))
    candidates = (dict(zip(available, counts, strict=True)) for counts in all_counts)
    solution = solve_subset_sum(available, capacity)
    assert solution <= Counter(available)
    assert total(solution) == max(
        size for size in map(total, candidates) if size <= capacity
    )


@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_plan_uses_every_item_once_at_any_scale(histogram, scale):
    histogram, used = {
        length: count * scale for length, count in histogram.items()
    }, Counter()
    for pattern, num_sequences in plan_packing(histogram, 30):
        assert total(pattern) <= 30
        used.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert used == histogram


@pytest.fixture(scope="module")
def encoders():
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    return Encoder(path), Tokenizer.from_file(str(path))


@settings(max_examples=3000)
@given(text=st.one_of(st.text(), LATIN_TEXTS))
def test_encoder_matches_tokenizer_library(encoders, text):
    encoder, tokenizer = encoders
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_query_packs_every_token_once_with_bounded_padding(spark, sample_dir):
    chunks = records(queries.packed_sequences(spark, sample_dir))
    docs = stored(sample_dir)
    chunks_by_doc = grouped(chunks, "doc_id")
    for doc, ids in zip(
        docs, expected_token_ids(doc["text"] for doc in docs), strict=True
    ):
        next_start = 0
        for chunk in sorted(
            chunks_by_doc.pop(doc["doc_id"]), key=lambda chunk: chunk["start"]
        ):
            chunk_tokens = ids[next_start : next_start + chunk["length"]]
            assert (chunk["start"], chunk["doc_tokens"]) == (next_start, len(ids))
            assert chunk["ids_crc32"] == zlib.crc32(
                struct.pack(f"<{len(chunk_tokens)}I", *chunk_tokens)
            )
            next_start += chunk["length"]
        assert next_start == len(ids)
    assert not chunks_by_doc
    lengths = validated_sequence_lengths(chunks, packing.MAX_SEQUENCE_LENGTH)
    assert len(lengths) <= lengths.total() // packing.MAX_SEQUENCE_LENGTH + 2


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_edge_case_rows_round_trip_through_assembled_sequences(spark, name):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, "one of many copies") for doc_id in range(100, 700)),
    ]
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows), "length"),
        tokenizer_path(name),
        1,
        capacity=64,
    )
    packed_df = packing.pack_chunks(chunks_df, capacity=64)
    packed_rows = records(packed_df)
    sequences = {
        row["sequence_id"]: row["input_ids"]
        for row in records(packing.assemble_sequences(packed_df, -1, 64))
    }
    for sequence_id, length in validated_sequence_lengths(packed_rows, 64).items():
        assert sequences[sequence_id][length:] == (
            [] if length.bit_count() == 1 else [-1] * (64 - length)
        )
    actual = Counter(
        (
            chunk["doc_id"],
            chunk["start"],
            *sequences[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]],
        )
        for chunk in packed_rows
    )
    tokenized = zip(
        rows, expected_token_ids((text for _, text in rows), name), strict=True
    )
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 64])
        for (doc_id, _), ids in tokenized
        for start in range(0, len(ids), 64)
    )


def test_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    chunks_df = with_conflicting_columns(spark.range(1, 9).toDF("length"), "offset")
    packed_rows = records(packing.pack_chunks(chunks_df, capacity=9))
    assert set(validated_sequence_lengths(packed_rows, 9).values()) == {9}
    assert {row["rank"] for row in packed_rows} == {"rank"}
    with pytest.raises(ValueError, match="from 1 to 7"):
        packing.pack_chunks(chunks_df, capacity=7)


def test_empty_table(spark):
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, []), tokenizer_path(queries.PACKING_TOKENIZER), 1
    )
    assert packing.pack_chunks(chunks_df).isEmpty()
