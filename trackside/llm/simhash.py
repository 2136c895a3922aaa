"""Near-duplicate detection with SimHash fingerprints (Charikar 2002) and multi-index hashing (Norouzi et al. 2012).

If two fingerprints differ in at most ``r`` bits, then one of their ``m`` segments differs in at most ``r // m`` bits.
Each segment is therefore used as an index key. Every fingerprint probes a small Hamming ball around each segment, and
candidates are verified on all 64 bits. Two 32-bit segments keep the buckets small for up to tens of billions of texts.
"""

from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trackside.llm.batches import Batches, map_batches, make_row_udf
from trackside.llm.documents import utf8_bytes, document_key, id_of, unique_column_name
from trackside.operators.graphs import connected_components, find_component_roots
from trackside.operators.groups import salted_join_groups
from trackside.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2
BLOCK_SIZE = 256

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash, in which a bit is set if more than half of the shingle hashes have it set."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )


def _segment_probe_keys(
    fingerprints: DataFrame, num_segments: int, radius: int
) -> DataFrame:
    """Generate probe keys per ``fingerprint``: each segment's own value and all lower values within ``radius`` bits."""
    bounds = pairwise(
        _FINGERPRINT_BITS * segment // num_segments
        for segment in range(num_segments + 1)
    )
    masks_sql = ", ".join(
        f"named_struct('segment', {segment}, 'bits', {_bit_mask(range(low, high))}L, 'flips', {_bit_mask(flipped)}L)"
        for segment, (low, high) in enumerate(bounds)
        for distance in range(radius + 1)
        for flipped in combinations(range(low, high), distance)
    )
    segment_value = F.col("fingerprint").bitwiseAND(F.col("bits"))
    exploded = fingerprints.select(
        "fingerprint", F.inline(F.expr(f"array({masks_sql})"))
    )
    probes = exploded.withColumn(
        "value", segment_value.bitwiseXOR(F.col("flips"))
    ).filter(F.col("value") <= segment_value)
    return probes.select("segment", "value", "fingerprint")


def _verify_candidate_edges(batches: Batches, max_distance: int) -> Batches:
    """Filter candidate pairs by full Hamming distance, and emit minimal edges preserving each batch's components."""
    for batch in batches:
        candidates = batch["matches"].flatten().to_numpy()
        probes = batch["fingerprint"].to_numpy()[
            batch["matches"].value_parent_indices()
        ]
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        )
        nodes, endpoints = np.unique(
            np.concatenate([probes[is_match], candidates[is_match]]),
            return_inverse=True,
        )
        roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = SEGMENTS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(node, other)`` edges giving distinct fingerprints the same components as all near-duplicate pairs.

    Each bucket is split into blocks of about ``block_size`` that are spread across tasks. A probe checks every block.
    """
    bucket_keys = ["segment", "value"]
    entries = _segment_probe_keys(fingerprints, num_segments, radius=0)
    bucket_stats = entries.groupBy(*bucket_keys).agg(
        F.count("*").alias("size"), F.min("fingerprint").alias("lowest")
    )
    num_blocks = F.ceil(F.col("size") / block_size)
    salted_entries = entries.join(bucket_stats, bucket_keys).withColumn(
        "block", F.pmod(F.xxhash64("fingerprint"), num_blocks)
    )
    index = salted_entries.groupBy(*bucket_keys, "block").agg(
        F.collect_list("fingerprint").alias("matches")
    )

    probes = (
        _segment_probe_keys(fingerprints, num_segments, max_distance // num_segments)
        .hint("merge")
        .join(bucket_stats, bucket_keys)
    )
    has_candidates = (F.col("size") > 1) | (F.col("lowest") != F.col("fingerprint"))
    block_probes = probes.filter(has_candidates).withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    candidates = (
        block_probes.hint("merge")
        .join(index, [*bucket_keys, "block"])
        .select("fingerprint", "matches")
    )
    return map_batches(
        candidates,
        partial(_verify_candidate_edges, max_distance=max_distance),
        "node long, other long",
    )


def _with_component_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the minimum key in its connected component."""
    fingerprint_udf = make_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            fingerprint_udf(utf8_bytes()).alias("fingerprint"),
        )
    )
    # Collapse identical fingerprints so that later steps process each one only once.
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("members")
        )
    )
    labels = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "label")
    labelled = distinct_fingerprints.drop("members").join(labels, "fingerprint")
    components = labelled.groupBy("label").agg(
        F.min("first").alias("leader"), F.count("*").alias("members")
    )
    component_members = salted_join_groups(
        labels, materialize(components), ["label"], "fingerprint"
    )
    with_leaders = distinct_fingerprints.join(
        component_members.select("fingerprint", "leader"), "fingerprint", "left"
    )
    leaders = materialize(
        with_leaders.select(
            "fingerprint", "members", F.coalesce("leader", "first").alias("leader")
        )
    )
    return salted_join_groups(fingerprints, leaders, ["fingerprint"], "key")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``, the minimum ID in its component.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle forms one shingle.
    Null and blank texts have fingerprint zero and are matched like any other. All rows are returned, including
    duplicates. Null IDs are skipped when labelling a group, so ``component_id`` is null only if all its IDs are null.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    groups = _with_component_keys(docs, shingle_words, max_distance)
    id_columns = id_of(F.col("key")).alias("doc_id"), id_of(F.col("leader")).alias(
        "component_id"
    )
    return groups.select(id_columns[0], "fingerprint", id_columns[1])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving the input schema.

    The row with the minimum ID is kept. Ties are broken by a hash of the text, and then by the remaining columns.
    """
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "place")
    groups = _with_component_keys(docs, shingle_words, max_distance)
    leader_keys = (
        groups.filter(F.col("key") == F.col("leader"))
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    tiebreaker = F.to_json(
        F.struct(
            *(
                F.col("`" + name.replace("`", "``") + "`")
                for name in docs.drop("text").columns
            )
        )
    )
    ranked = docs.withColumn(key_col, document_key())
    ranked = ranked.withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    return (
        ranked.filter(F.col(row_num_col) == 1)
        .join(leader_keys, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )
