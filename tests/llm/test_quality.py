"""Test the base counts against reference SQL and the likelihood ratio against held-out labels."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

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
from trackside.llm import quality, queries
from trackside.llm.quality_sql import BASE_COUNTS_SQL
from trackside.llm.tables import read_table


def expected_base_counts(rows):
    connection = duckdb.connect()
    connection.register("documents", pa.Table.from_pylist(rows))
    return records(connection.sql(BASE_COUNTS_SQL))


def test_query_counts_match_sql_and_use_no_python_udfs(spark, sample_dir, capsys):
    assessed_df = queries.document_quality(spark, sample_dir)
    assert_same_rows(
        assessed_df.drop("kept", "score"), expected_base_counts(stored(sample_dir))
    )
    assessed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_base_counts_for_edge_cases_and_threshold_boundaries(spark):
    five_gram = "a b c d e"
    filler_words = [f"w{i}" for i in range(40)]
    boundary_texts = [
        " ".join([five_gram, *filler_words, five_gram]),
        " ".join([five_gram, *filler_words[1:], five_gram]),
        " ".join(filler_words[:9]),
        " ".join(filler_words[:10]),
        "x " * 6,
        "x\nx\nx \n \n \nx\r\n#*$%&|<>!",
    ]
    docs_df = documents(
        spark,
        list(enumerate([*boundary_texts, *(text for _, text in EDGE_CASE_DOCUMENTS)])),
    )
    assessed_rows = records(
        quality.assess_quality(docs_df, docs_df.limit(0))
        .drop("text", "score")
        .orderBy("doc_id")
    )
    assert [row["base_failed"] for row in assessed_rows[:4]] == [
        False,
        True,
        True,
        False,
    ]
    assert all(row.pop("kept") != row["base_failed"] for row in assessed_rows)
    assert_same_rows(assessed_rows, expected_base_counts(records(docs_df)))


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    docs_df = documents(
        spark, [(doc_id, prose(doc_id) + " ##" * doc_id) for doc_id in range(12)]
    )
    features = dict(
        docs_df.select("doc_id", quality.feature_hashes(F.col("text"))).collect()
    )
    buckets = {
        doc_id: [value % quality.NUM_BUCKETS for value in hashes]
        for doc_id, hashes in features.items()
    }
    trusted_counts, raw_counts = (
        Counter(bucket for doc_id in range(count) for bucket in buckets[doc_id])
        for count in (3, 12)
    )
    scale = trusted_counts.total() / raw_counts.total()
    for doc_id, score in (
        quality.assess_quality(docs_df, docs_df.filter("doc_id < 3"))
        .select("doc_id", "score")
        .collect()
    ):
        log_ratios = [
            math.log((trusted_counts[bucket] + 1) / (scale * raw_counts[bucket] + 1))
            for bucket in buckets[doc_id]
        ]
        assert len(log_ratios) == 2 * (60 + doc_id)
        assert abs(score - sum(log_ratios) / len(log_ratios)) < 1e-3


def test_predictions_match_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    docs_df = read_table(spark, data_dir, "documents").repartition(4)
    labels_df = read_table(spark, data_dir, "labels")
    trusted_df = quality.sample_trusted_docs(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    retained_ids = {
        row.doc_id
        for row in quality.drop_low_quality(docs_df, trusted_df)
        .select("doc_id")
        .collect()
    }
    held_out = (row for row in stored(data_dir, "labels") if row["doc_id"] % 2)
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in retained_ids) for row in held_out
    )
    assert (
        confusion_matrix[0, False]
        >= 0.95 * (confusion_matrix[0, False] + confusion_matrix[0, True])
        > 0
    )
    assert (
        confusion_matrix[1, True]
        >= 0.95 * (confusion_matrix[1, False] + confusion_matrix[1, True])
        > 0
    )


def test_trusted_sample_is_bounded_and_handles_null_and_duplicate_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, None, 0),
        (5, 0, 0),
        (None, 1, 0),
    ]
    labels_df = table(
        spark, rows, doc_id=pa.int64(), quality=pa.int64(), toxic=pa.int64()
    )
    docs_df = documents(spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, None)])
    assert sorted(
        row.doc_id for row in quality.sample_trusted_docs(docs_df, labels_df).collect()
    ) == [1, 2]
    assert quality.sample_trusted_docs(docs_df, labels_df, max_trusted=1).count() <= 1


def test_filter_matches_assessment_on_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "score", "n_words"
    )
    assessed_rows = records(quality.assess_quality(docs_df, docs_df))
    filtered_df = quality.drop_low_quality(docs_df, docs_df)
    assert len(assessed_rows) == len(EDGE_CASE_DOCUMENTS)
    assert_conflicting_columns_preserved(assessed_rows)
    assert filtered_df.columns == docs_df.columns
    expected = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in assessed_rows
        if row["kept"]
    ]
    assert len(expected) == 8
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert quality.assess_quality(empty_df, empty_df).isEmpty()
