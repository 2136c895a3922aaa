"""Test SimHash fingerprints and near-duplicate groups against a brute-force, all-pairs reference."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests import by_hand
from tests.comparing import assert_same_rows, records
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    stored,
    table,
    with_conflicting_columns,
)
from trackside.llm import queries, simhash
from trackside.operators.groups import ROWS_PER_SALT_CONF
from trackside.session import configured


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_components(fingerprints, max_distance=3):
    pairs = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )
    return by_hand.components(set(fingerprints), pairs)


def expected_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = expected_components(fingerprints)
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        member_ids = [
            other_id
            for (other_id, _), other in zip(rows, fingerprints, strict=True)
            if other in components[fingerprint] and other_id is not None
        ]
        yield {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(member_ids, default=None),
        }


def make_near_duplicates(count):
    """Yield a chain of documents, each differing from the previous one by a single word."""
    words = prose(9, 300).split()
    for i in range(count):
        words[i * 7] = f"edit{i}"
        yield 100 + i * 37 % count, " ".join(words)


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(sample_dir)]
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), list(expected_groups(rows))
    )


def test_groups_edge_cases_transitive_matches_and_skewed_duplicates(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *make_near_duplicates(40),
        *((doc_id, prose(8).upper()) for doc_id in range(500, 560)),
        (600, prose(8)),
    ]
    expected = list(expected_groups(rows))
    assert len({row["component_id"] for row in expected}) + 10 < len(
        {row["fingerprint"] for row in expected}
    )
    with configured(spark, {ROWS_PER_SALT_CONF: 5}):
        actual = records(
            simhash.find_near_duplicate_groups(
                with_conflicting_columns(documents(spark, rows), "fingerprint")
            )
        )
    assert_same_rows(
        [
            {**row, "fingerprint": f"{row['fingerprint'] % 2**64:016x}"}
            for row in actual
        ],
        expected,
    )


@pytest.mark.parametrize(("max_distance", "segments"), [(3, 2), (5, 2), (3, 4), (4, 3)])
def test_edges_connect_near_duplicates_regardless_of_bit_positions(
    spark, max_distance, segments
):
    rng, fingerprints = random.Random(0), set()
    for _ in range(150):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            ),
        }
    fingerprints |= {rng.getrandbits(12) << 52 for _ in range(60)}
    signed = [value - 2**63 for value in fingerprints]
    fingerprints_df = table(spark, [*zip(signed)], fingerprint=pa.int64())
    edges_df = simhash.find_near_duplicate_edges(
        fingerprints_df, max_distance, segments, block_size=8
    )
    assert by_hand.components(
        set(signed), map(tuple, edges_df.collect())
    ) == expected_components(signed, max_distance)


def test_retains_exactly_one_row_per_group(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    deduped_rows = records(simhash.drop_near_duplicates(docs_df))
    assert_conflicting_columns_preserved(deduped_rows)
    assert list(deduped_rows[0]) == docs_df.columns
    expected = [EDGE_CASE_DOCUMENTS[index] for index in (0, 4, 6, 8, 9, 10, 11, 12, 13)]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in deduped_rows), key=repr
    ) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
