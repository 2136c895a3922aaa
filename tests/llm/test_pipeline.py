"""End-to-end tests for the five-stage corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.comparing import records
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.llm.test_packing import expected_token_ids, validated_sequence_lengths
from trackside.llm.tables import SCHEMAS, read_table


def write_corpus(folder, **tables):
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    # Synthetic cases: low-quality text, a near-duplicate, a repeated line and a benchmark leak.
    dirty_texts = {
        20: " ### ".join(prose(20, 200).split()),
        21: prose(31).capitalize().replace(" ", "  ", 3),
        22: f"{prose(22)}\n{prose(32)}",
        23: f"{prose(23)} {prose(99, 30)}",
    }
    clean_texts = {seed - 20: prose(seed) for seed in range(30, 40)}
    data_dir = write_corpus(
        tmp_path,
        documents=[*EDGE_CASE_DOCUMENTS, *clean_texts.items(), *dirty_texts.items()],
        labels=[(doc_id, 1, 0) for doc_id in (7, *clean_texts)],
        benchmark=[(1, prose(99, 30))],
    )
    docs_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(records(docs_df))

    ids = [{row["doc_id"] for row in rows} for rows in stage_outputs]
    assert ids[0] == {None, 4, 5, 7, *clean_texts, 21, 22, 23}
    assert [before - after for before, after in zip(ids, ids[1:], strict=False)] == [
        {21},
        set(),
        {23},
        set(),
    ]
    final_docs, chunks = stage_outputs[-2:]
    assert_conflicting_columns_preserved(final_docs)
    texts = {row["doc_id"]: row["text"] for row in final_docs}
    assert texts.items() >= {**clean_texts, 22: prose(22)}.items()
    assert all(row["n_chars"] == len(row["text"]) for row in final_docs)
    assert validated_sequence_lengths(chunks, 2048).total() == sum(
        map(len, expected_token_ids(row["text"] for row in final_docs))
    )


def test_drops_benchmark_leak_after_dedup_removes_most_of_it(spark, tmp_path):
    # The benchmark item and the documents that quote it are synthetic.
    opening, middle = prose(90, 14), prose(91, 30)
    benchmark_item = f"{opening}. {middle}."
    rows = [
        (doc_id, f"{prose(doc_id)} {benchmark_item} {prose(doc_id + 10)}")
        for doc_id in range(1, 21)
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, (40, prose(40))], benchmark=[(1, benchmark_item)]
    )
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert any(
        opening in row["text"] and middle not in row["text"]
        for row in records(deduped_df)
    )
    decontaminated_rows = records(
        corpus_pipeline.remove_benchmark_leaks(spark, deduped_df, data_dir)
    )
    assert 40 in {row["doc_id"] for row in decontaminated_rows}
    assert not any(opening in row["text"] for row in decontaminated_rows)


def test_run_retains_most_high_quality_documents_without_duplicates(spark, sample_dir):
    packed_ids = {
        row["doc_id"] for row in records(corpus_pipeline.run(spark, sample_dir))
    }
    texts = [doc["text"] for doc in stored(sample_dir) if doc["doc_id"] in packed_ids]
    assert len(set(texts)) == len(texts)
    high_quality_ids, low_quality_ids = (
        {
            row["doc_id"]
            for row in stored(sample_dir, "labels")
            if row["quality"] == label
        }
        for label in (1, 0)
    )
    assert not low_quality_ids & packed_ids
    assert len(high_quality_ids & packed_ids) > 0.75 * len(high_quality_ids)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
