"""Exact substring deduplication (Lee et al. 2022) using a suffix array built from a prefix-free parse.

The dictionary and parse are partitioned by each phrase's closing trigger, so identical windows always share a bucket.
A bucket with one occurrence has no duplicates, and one whose occurrences all share a context has only duplicates. Only
the remaining buckets, at the boundaries of duplicate spans, need their bytes fetched and their suffixes sorted, once
per distinct context. More repetitive text therefore requires less sorting.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.llm.batches import Batches, flat_map_rows, map_batches, make_row_udf
from trackside.llm.documents import utf8_bytes, document_key, let, join_document_results
from trackside.llm.prefix_free import PrefixFreeParser, build_suffix_array
from trackside.operators.groups import salted_join_groups
from trackside.session import materialize

MIN_LENGTH = 400
MAX_BUCKET_SIZE = 20_000

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def _find_repeated_phrases(docs: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return phrases whose trigger repeats, with their bucket's row count (``members``) and ``branches`` flag."""
    texts = docs.select(document_key().alias("key"), utf8_bytes().alias("text"))
    schema = "trigger long, context long, lead int, windows int, starts array<int>"
    phrases = flat_map_rows(texts, ["text"], parser.parse, schema)
    bucket_stats = phrases.groupBy("trigger").agg(
        F.count("*").alias("members"),
        F.max(F.size("starts")).alias("most_starts"),
        (F.min("context") != F.max("context")).alias("branches"),
    )
    repeated_triggers = bucket_stats.filter(
        (F.col("members") > 1) | (F.col("most_starts") > 1)
    ).drop("most_starts")
    return materialize(
        salted_join_groups(phrases, materialize(repeated_triggers), ["trigger"], "key")
    )


def _find_branching_contexts(
    docs: DataFrame, repeated_phrases: DataFrame, min_length: int
) -> DataFrame:
    """Return each distinct context in multi-context buckets, with its ``bytes``, one location and ``copies`` count."""
    location = F.struct(
        "key", F.col("starts")[0].alias("start"), "lead", "windows", "members"
    )
    by_context = repeated_phrases.filter("branches").groupBy("trigger", "context")
    representatives = by_context.agg(
        F.min(location).alias("place"), F.sum(F.size("starts")).alias("copies")
    )
    request_struct = F.struct(
        "trigger",
        "copies",
        "place.start",
        "place.lead",
        "place.windows",
        "place.members",
    )
    requests = representatives.groupBy("place.key").agg(
        F.collect_list(request_struct).alias("requests")
    )

    def extract_contexts(text: Column) -> Column:
        def with_bytes(request: Column) -> Column:
            return request.withField(
                "bytes",
                text.substr(
                    request["start"] + 1, request["windows"] + (min_length - 1)
                ),
            )

        return F.transform("requests", with_bytes)

    texts = docs.select("text", document_key().alias("key")).join(requests, "key")
    return texts.select("key", F.inline(let(utf8_bytes(), extract_contexts)))


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Rebatch rows sorted by trigger so that no bucket is split across batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        triggers = batch["trigger"].to_numpy()
        if last_bucket_start := np.searchsorted(triggers, triggers[-1]):
            yield batch[:last_bucket_start]
        remainder = batch[last_bucket_start:]
    if remainder is not None:
        yield remainder


def _find_unique_runs(batches: Batches, parser: PrefixFreeParser) -> Batches:
    """Yield runs of windows whose context occurs once and that differ from both suffix array neighbours."""
    for batch in _align_batches_to_buckets(batches):
        is_unique = np.zeros((batch.num_rows, parser.max_gap), bool)
        for lead, (rows, equals_next) in enumerate(
            build_suffix_array(batch["head"], batch["tail"], parser)
        ):
            is_unique[rows, lead] = True
            is_unique[rows[1:][equals_next], lead] = is_unique[
                rows[:-1][equals_next], lead
            ] = False
        is_unique[batch["copies"].to_numpy() > 1] = False
        rows, leads = np.nonzero(np.diff(is_unique, prepend=False, append=False))
        starts = batch["trigger_start"].to_numpy()[rows[::2]] - leads[1::2] + 1
        columns = (
            batch["key"].take(rows[::2]),
            starts.astype(np.int32),
            (leads[1::2] - leads[::2]).astype(np.int32),
        )
        yield pa.record_batch(list(columns), names=["key", "start", "windows"])


def _find_unique_windows(contexts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return ``(key, start, windows)`` runs of windows that occur exactly once in the corpus."""
    split_contexts = contexts.select(
        "trigger",
        "key",
        "copies",
        (F.col("start") + F.col("lead")).alias("trigger_start"),
        F.substr("bytes", F.lit(1), "lead").alias("head"),
        F.substr("bytes", F.col("lead") + 1).alias("tail"),
    )
    sorted_contexts = split_contexts.repartition("trigger").sortWithinPartitions(
        "trigger", "tail"
    )
    schema = StructType(
        [split_contexts.schema["key"], *StructType.fromDDL("start int, windows int")]
    )
    return map_batches(
        sorted_contexts, partial(_find_unique_runs, parser=parser), schema
    )


def _find_unique_windows_in_large_buckets(
    contexts: DataFrame, min_length: int
) -> DataFrame:
    """Find unique windows in buckets too large for one task, grouping by window hash to distribute the work."""
    windows = contexts.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    window_hash = F.unhex(
        F.sha1(F.substr("bytes", F.col("step") + 1, F.lit(min_length)))
    )
    location = F.struct(
        "key",
        (F.col("start") + F.col("step")).alias("start"),
        F.lit(1).alias("windows"),
    )
    window_counts = windows.groupBy(window_hash).agg(
        F.min(location).alias("place"), F.sum("copies").alias("copies")
    )
    return window_counts.filter(F.col("copies") == 1).select("place.*")


def _remove_repeated_spans(
    text: bytes | None, runs: list[dict] | None, min_length: int
) -> tuple | None:
    """Remove windows that appear only in ``shared`` runs. Return the remaining bytes and the merged removed spans."""
    if runs is None:
        return None
    is_duplicate = np.zeros(len(text), bool)
    spans = []
    for run in sorted(runs, key=lambda run: not run["shared"]):
        for start in run["starts"]:
            is_duplicate[start : start + run["windows"]] = run["shared"]
    for run_start, run_end in (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).tolist()
    ):
        start = spans.pop()[0] if spans and spans[-1][1] >= run_start else run_start
        spans.append((start, run_end - 1 + min_length))
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return (
        b"".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        ),
        spans,
    )


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove duplicate substrings, adding the ``removed`` byte spans and the remaining ``kept`` bytes to every row.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs elsewhere, in the same text or
    another. All occurrences are removed, and matches never cross document boundaries. Spans are maximal, zero-based,
    end-exclusive UTF-8 byte ranges. They may split a character, so ``kept`` is binary. ``max_bucket_size`` limits how
    many contexts a task holds at a time and does not affect the result.

    Null texts are treated as empty. IDs may be null or non-unique, and duplicate rows count as duplicate text. Existing
    columns with the same names as the outputs are overwritten. Empty input returns an empty DataFrame.
    """
    parser = PrefixFreeParser(min_length)
    repeated_phrases = _find_repeated_phrases(docs, parser)
    is_small_bucket = F.col("members") <= max_bucket_size
    unique_runs = _find_unique_windows(
        _find_branching_contexts(
            docs, repeated_phrases.filter(is_small_bucket), min_length
        ),
        parser,
    ).union(
        _find_unique_windows_in_large_buckets(
            _find_branching_contexts(
                docs, repeated_phrases.filter(~is_small_bucket), min_length
            ),
            min_length,
        )
    )
    runs = repeated_phrases.select(
        "key", F.lit(True).alias("shared"), "starts", "windows"
    )
    runs = runs.union(
        unique_runs.select("key", F.lit(False), F.array("start"), "windows")
    )
    runs_by_doc = runs.groupBy("key").agg(
        F.collect_list(F.struct("shared", "starts", "windows")).alias("runs")
    )
    remove_spans_udf = make_row_udf(
        partial(_remove_repeated_spans, min_length=min_length),
        f"kept binary, removed {_SPANS_SCHEMA}",
    )

    def build_result(doc_runs: Column) -> Column:
        unchanged = F.struct(
            utf8_bytes().alias("kept"), F.array().cast(_SPANS_SCHEMA).alias("removed")
        )
        return F.coalesce(
            remove_spans_udf(
                F.when(doc_runs.isNotNull(), utf8_bytes()), doc_runs["runs"]
            ),
            unchanged,
        )

    return join_document_results(docs, runs_by_doc, build_result)
