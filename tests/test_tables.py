"""Tests for Parquet and versioned tables, compaction, merges, archiving and JDBC tables."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, database
from tests.made_up import make_input_df, update
from trackside.functions.times import DAY, parse_service_date
from trackside.jobs.archive import archive_by_day
from trackside.jobs.compaction import compact_table
from trackside.jobs.merges import CallPredictions, CurrentEntities, split_by_period
from trackside.plans import upkeep_sql
from trackside.schemas import LONG, TEXT, struct
from trackside.session import configured
from trackside.sources.database import (
    JDBC_CONFIG_PREFIX,
    DatabaseTable,
    get_database_url,
)
from trackside.sources.files import Folder
from trackside.sources.merging import MergeOnReadTable
from trackside.sources.tables import ParquetTable, read_input
from trackside.sources.versioned import VersionedTable

SCHEMA = struct(start_date=TEXT, number=LONG)


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA).coalesce(1)


def make_failing_df(spark):
    number = F.when(F.col("id") == 3, F.raise_error("broken input")).otherwise(
        F.col("id")
    )
    return spark.range(4, numPartitions=4).select(
        F.lit("20250301").alias("start_date"), number.alias("number")
    )


def content(table, **options):
    return sorted(map(tuple, table.read(**options).collect()))


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.write(rows(spark, ("a", 1)), "first_load")
    with pytest.raises(PySparkException, match="broken input"):
        table.write(make_failing_df(spark), "second")
    assert (table.last_load(), content(table)) == ("first_load", [("a", 1)])
    table.write(rows(spark), "second")
    assert (table.last_load(), content(table)) == ("second", [])


def test_writer_overwrites_only_affected_partitions_and_deletes_only_its_superseded_versions(
    spark, tmp_path
):
    def open_table():
        return VersionedTable(
            spark, str(tmp_path), SCHEMA, day=parse_service_date(F.col("start_date"))
        )

    open_table().write(rows(spark, ("20250302", 0)), "earlier-run")
    table = open_table()
    table.write(
        rows(spark, ("20250301", 0), ("no date", 0), ("20250302", 0)), "still-needed"
    )
    for number in range(10):
        table.write(rows(spark, ("20250302", number)), str(number))
    assert content(table) == [("20250301", 0), ("20250302", 9), ("no date", 0)]
    assert content(table, near=rows(spark, ("20250301", 5))) == [("20250301", 0)]
    retained_load_ids = {folder.name.partition("_")[2] for folder in tmp_path.iterdir()}
    assert retained_load_ids == {"earlier-run", "still-needed", *map(str, range(1, 10))}


def test_failed_append_or_replace_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(spark, ("a", 1)), "backfill")
    for write, load_id in (table.replace, "backfill"), (table.append, "streamed"):
        with pytest.raises(PySparkException, match="broken input"):
            write(make_failing_df(spark), load_id)
    table.append(rows(spark, ("never finished", 0)), "cut-off")
    (tmp_path / "load=cut-off" / "_SUCCESS").unlink()
    assert content(table) == [("a", 1)]
    table.replace(rows(spark, ("b", 2)), "backfill")
    assert content(table) == [("b", 2)]


def test_compaction_preserves_rows_and_rewrites_only_days_with_new_loads(
    spark, tmp_path
):
    table = ParquetTable(spark, str(tmp_path), SCHEMA)
    loads = {
        "2025-03-01T1": [("a", 1), ("a", 1)],
        "2025-03-01T2": [],
        "2025-03-02T1": [(None, None)],
        "x-0": [("", 0)],
    }
    for load_id, values in loads.items():
        table.append(rows(spark, *values), load_id)
    compact_table(table)
    table.append(rows(spark, ("a", 1), ("a", 1)), "2025-03-01T1")
    table.append(rows(spark, ("later", 2)), "2025-03-01T3")
    for _ in range(2):
        compact_table(table)

    expected_df = rows(spark, *sum(loads.values(), []), ("later", 2))
    table.register("compacted")
    assert_same_rows(table.read(), expected_df)
    assert_same_rows(spark.table("compacted"), expected_df)
    assert (table.loads(), len(table.read().inputFiles())) == ([], 3)
    assert table.days()["2025-03-01"] == {
        "2025-03-01T1": 2,
        "2025-03-01T2": 0,
        "2025-03-01T3": 1,
    }
    assert [len(list(tmp_path.glob(f"day=2025-03-0{day}*"))) for day in (1, 2)] == [
        2,
        1,
    ]
    assert len(table.superseded()) == 6


def test_compacted_output_that_fails_validation_is_never_used(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, str(tmp_path), SCHEMA)
    original_write = Folder.write
    table.append(rows(spark, ("a", 1), ("b", 2)), "first")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="does not hold the rows"
    ):
        patch.setattr(
            Folder,
            "write",
            lambda folder, df: original_write(folder, df.replace("b", "c")),
        )
        compact_table(table)
    assert (table.loads(), content(table)) == (["first"], [("a", 1), ("b", 2)])
    compact_table(table)
    assert (table.loads(), content(table)) == ([], [("a", 1), ("b", 2)])


def test_small_merges_do_not_rewrite_large_base_files(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("start_date").agg(F.max("number").alias("number"))

    def get_file_sizes():
        return {path: path.stat().st_size for path in tmp_path.rglob("*.parquet")}

    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, get_max_per_key)
    delta_sizes = {}
    table.merge(
        spark.range(50_000).selectExpr("md5(string(id)) AS start_date", "id AS number")
    )
    base_sizes = get_file_sizes()
    for number in range(18):
        table.merge(rows(spark, ("changing", number)))
        delta_sizes |= {
            path: size
            for path, size in get_file_sizes().items()
            if path not in base_sizes
        }
    assert sum(delta_sizes.values()) < sum(base_sizes.values()) / 20
    assert len(table.read().inputFiles()) <= len(base_sizes) + 8
    assert len(get_file_sizes()) < len(base_sizes) + len(delta_sizes)
    assert table.read().count() == 50_001
    assert content(table, near=rows(spark, ("changing", 0)).drop("number")) == [
        ("changing", 17)
    ]


def test_prediction_merge_handles_out_of_order_and_replayed_loads(
    spark, awkward_dir, tmp_path
):
    table = CallPredictions(spark, str(tmp_path))
    loads = list(split_by_period(read_input(spark, awkward_dir, "stop_updates"), DAY))
    assert len(loads) == 3
    for updates, load_id in [*reversed(loads), loads[1]]:
        table.merge(updates, load_id)
    assert_same_rows(
        table.read(), database(awkward_dir).sql(upkeep_sql.LATEST_PREDICTIONS)
    )


def test_entity_merge_handles_out_of_order_and_replayed_loads_and_preserves_payloads(
    spark, awkward_dir, tmp_path
):
    entities = read_input(spark, awkward_dir, "feed_entities")
    table = CurrentEntities(spark, str(tmp_path))
    loads = list(split_by_period(entities, DAY))
    for changes, _ in [*reversed(loads), loads[0]]:
        table.merge(changes)
    expected_sql = f"FROM feed_entities SEMI JOIN ({upkeep_sql.CURRENT_ENTITIES}) USING (record_id)"
    assert_same_rows(table.read(), database(awkward_dir).sql(expected_sql))


def test_rewriting_one_date_leaves_other_partitions_unchanged(spark, tmp_path):
    def get_file_mtimes(day):
        return {
            path.name: path.stat().st_mtime_ns
            for path in (tmp_path / f"ingest_date=2025-03-0{day}").iterdir()
        }

    initial_rows = [update(1, 0), update(1, 0), update(2, DAY)]
    archive_by_day(make_input_df(spark, "stop_updates", initial_rows), str(tmp_path))
    mtimes_before = get_file_mtimes(6)
    extended_df = make_input_df(
        spark,
        "stop_updates",
        [*initial_rows, update(3, 0), update(4, DAY, arrival_delay=5)],
    )
    audit_df = archive_by_day(extended_df, str(tmp_path), [date(2025, 3, 7)])
    assert [tuple(row) for row in audit_df.collect()] == [
        (date(2025, 3, 7), 2, 2, 2, 5)
    ]
    assert get_file_mtimes(6) == mtimes_before
    assert sorted(
        row.record_id for row in spark.read.parquet(str(tmp_path)).collect()
    ) == [1, 2, 4]


def test_archive_raises_on_conflicting_rows_with_same_id(spark, tmp_path):
    with pytest.raises(OSError, match="does not match its input"):
        archive_by_day(
            make_input_df(
                spark, "stop_updates", [update(1, 0), update(1, 0, arrival_delay=5)]
            ),
            str(tmp_path),
        )


@pytest.fixture
def relational(spark):
    table = DatabaseTable(spark, get_database_url(spark), "numbers", SCHEMA)
    table.create()
    table.append(rows(spark, ("existing", 0)), "first")
    return table


def test_database_append_is_idempotent_and_preserves_text(spark, relational):
    values = [("", 1), ("Zürich 😀 ", 2), ("x" * 40_000, 3), (None, None)]
    relational.create()
    for _ in range(2):
        relational.append(rows(spark, *values), "it's the second")
    assert_same_rows(
        relational.read(split_by="number"), rows(spark, ("existing", 0), *values)
    )


def test_failed_database_load_raises_and_inserts_nothing(spark, relational):
    with pytest.raises(PySparkException, match="broken input"):
        relational.append(make_failing_df(spark), "second")
    assert (relational.has("second"), content(relational)) == (False, [("existing", 0)])


def test_duplicate_staged_rows_from_task_retry_are_not_committed(
    spark, relational, monkeypatch
):
    original_insert = DatabaseTable._insert
    monkeypatch.setattr(
        DatabaseTable,
        "_insert",
        lambda self, df, name: original_insert(self, df.union(df), name),
    )
    with pytest.raises(OSError, match="staged 2 rows"):
        relational.append(rows(spark, ("new", 1)), "second")
    assert content(relational) == [("existing", 0)]


def test_read_and_append_tolerate_columns_missing_from_older_schema(spark):
    url = get_database_url(spark)
    old_table, new_table = (
        DatabaseTable(spark, url, "numbers", schema)
        for schema in (struct(number=LONG), SCHEMA)
    )
    for table, number in (old_table, 1), (new_table, 2):
        table.create()
        table.append(rows(spark, ("lost", number)), str(number))
    assert sorted(
        row.number for row in new_table.read().filter("start_date IS NULL").collect()
    ) == [1, 2]


def test_partitioned_reads_are_balanced_despite_outliers(spark, relational):
    relational.append(
        rows(spark, *(("", 600 * number) for number in range(320)), ("", 2**63 - 1)),
        "second",
    )
    partition_counts = (
        relational.read(split_by="number")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 322
    assert max(row["count"] for row in partition_counts) < 30


def test_jdbc_url_and_credentials_come_from_spark_config(spark):
    url = get_database_url(spark)
    # These are dummy credentials. The database stores each user's tables in a schema named after the user.
    jdbc_options = {"url": url, "user": "ada", "password": "not-a-secret"}
    with configured(
        spark, {JDBC_CONFIG_PREFIX + key: value for key, value in jdbc_options.items()}
    ):
        table = DatabaseTable(spark, get_database_url(spark), "numbers", SCHEMA)
        table.create()
        table.append(rows(spark, ("a", 1)), "first")
    assert spark.read.jdbc(url, "ada.numbers").count() == 1


def test_merge_on_read_compaction_preserves_sums_and_last_load_id(spark, tmp_path):
    def open_table():
        total = F.sum("number").alias("number")
        return MergeOnReadTable(
            spark, str(tmp_path), SCHEMA, lambda df: df.groupBy("start_date").agg(total)
        )

    assert open_table().last_load() is None
    for batch_id in range(11):
        open_table().merge(rows(spark, ("counted", 1)), f"job_a-{batch_id}")
        assert open_table().last_load() == f"job_a-{batch_id}"
    assert content(open_table()) == [("counted", 11)]
