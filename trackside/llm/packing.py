"""Packing tokenized documents into fixed-capacity training sequences.

A document is split only where a chunk fills a whole sequence. The packing plan is computed from the histogram of chunk
lengths, which has at most ``capacity`` entries regardless of corpus size. Each chunk is then assigned a slot in the
plan by its rank among chunks of the same length.
"""

from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.llm.batches import flat_map_rows, make_row_udf
from trackside.llm.bin_slack import plan_packing
from trackside.llm.documents import text_column
from trackside.llm.encoding import ID_BYTES, Encoder
from trackside.session import materialize, get_parallelism

MAX_SEQUENCE_LENGTH = 2048

_MIN_PART_ROWS = 100
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_window",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: Path | str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into chunks of ``capacity`` tokens. The last may be shorter.

    Each chunk has its ``doc_id``, its ``start`` and ``length`` in tokens, the document's token count ``doc_tokens``,
    and its token ``ids`` as little-endian uint32 values. Null or empty text produces only the EOS token. Document ids
    may be null, and duplicate rows are each chunked. Other columns are ignored. Empty input produces no chunks.
    """
    encoder = Encoder(tokenizer_file)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def generate_chunks(text: str) -> Iterator[tuple]:
        ids = encoder.encode(text) + eos_bytes
        num_tokens = len(ids) // ID_BYTES
        for start in range(0, num_tokens, capacity):
            yield start, min(capacity, num_tokens - start), num_tokens, ids[
                start * ID_BYTES : (start + capacity) * ID_BYTES
            ]

    texts_df = docs.select("doc_id", text_column().alias("text"))
    return flat_map_rows(
        texts_df,
        ["text"],
        generate_chunks,
        "start long, length long, doc_tokens long, ids binary",
    )


def _slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the packing plan as a table mapping rank ranges for each chunk length to sequences and offsets."""
    slots = []
    next_rank = dict.fromkeys(histogram, 0)
    sequence_id = 0
    for pattern, num_sequences in plan_packing(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    count * num_sequences,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=list(_SLOT_COLUMNS),
    )


def _rank_within_length(
    chunks_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Assign a zero-based ``rank`` within each chunk length. Frequent lengths are salted and ranked in parallel."""
    rows_per_bucket = max(
        sum(histogram.values()) // (8 * get_parallelism(chunks_df.sparkSession)),
        _MIN_PART_ROWS,
    )
    bucket_counts = (
        histogram.get(length, 0) // rows_per_bucket + 1
        for length in range(max(histogram, default=0) + 1)
    )
    num_buckets = F.expr(f"array({', '.join(map(str, bucket_counts))})")[
        F.col("length")
    ]
    salted_df = chunks_df.withColumn("part", F.pmod("hash", num_buckets))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "part")
        .count()
        .select("length", "part", preceding_rows.alias("base"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("hash")
    )
    numbered_df = salted_df.withColumn("place", row_number).join(
        offsets_df, ["length", "part"]
    )
    return numbered_df.select(
        "piece", "length", (F.col("base") + F.col("place") - 1).alias("rank")
    )


def pack_chunks(chunks_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Each ``length`` must be between 1 and ``capacity``. Chunks of equal length are ordered by a hash of their columns,
    so the result is deterministic. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are
    preserved.
    """
    chunks_df, chunk = chunks_df.drop("sequence_id", "offset"), F.struct("*")
    row_hash = F.xxhash64(
        *(chunk[name] for name, dtype in chunks_df.dtypes if "map<" not in dtype)
    )
    chunks_df = materialize(
        chunks_df.select(
            chunk.alias("piece"), F.col("length").cast("long"), row_hash.alias("hash")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    # Safe to broadcast: the plan has a few rows per distinct length, so its size is bounded by the capacity.
    slots_df = F.broadcast(
        chunks_df.sparkSession.createDataFrame(_slots(histogram, capacity))
    )
    slot_index = F.col("rank") - F.col("first_rank")
    assigned_df = (
        _rank_within_length(chunks_df, histogram)
        .join(slots_df, "length")
        .filter((slot_index >= 0) & (slot_index < F.col("pieces")))
    )
    return assigned_df.select(
        "piece.*",
        (
            F.col("first_sequence")
            + F.call_function("div", slot_index, F.col("per_window"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + slot_index % F.col("per_window") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the chunks of each ``sequence_id`` into ``input_ids`` and record their start ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """

    def concat_and_pad(chunks: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(chunks), "<i4")
        return (
            ids
            if len(ids).bit_count() == 1
            else np.pad(ids, (0, capacity - len(ids)), constant_values=pad_id)
        )

    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    input_ids = make_row_udf(concat_and_pad, "array<int>")(F.col("parts.ids"))
    return grouped_df.select(
        "sequence_id",
        input_ids.alias("input_ids"),
        F.col("parts.offset").alias("offsets"),
    )
