"""Performance tests for large, skewed tables: balanced partitions, shuffle counts and column pruning."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, database
from tests.made_up import make_input_df, position, table, update
from trackside.operators.calls import build_prediction_versions
from trackside.operators.entities import decode_records, stop_rows
from trackside.operators.groups import fold_copies, explode_copies
from trackside.operators.timeline import (
    MIN_SLICE_ROWS_CONF,
    TASK_ROWS_CONF,
    Timeline,
    max_before,
    last_before,
    sum_before,
)
from trackside.operators.tracking import compute_match_coverage, track_trips
from trackside.plans import anomalies, service, tracking, tracking_sql, upkeep_sql
from trackside.schemas import UPDATE_TOPIC
from trackside.session import SHUFFLE_PARTITIONS_KEY, configured
from trackside.sources.tables import read_input


def ordered_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(params=[0, 1500], ids=["few copies", "one row copied heavily"])
def skewed(request, spark, as_if_huge):
    """Return a DataFrame with two hot keys, one of them null, and its Timeline."""
    rng = random.Random(0)
    rows = [
        {
            "key": rng.choice(["hot", None, str(rng.randrange(50))]),
            "time": time,
            "value": rng.choice([None, 1, 5, -7]),
        }
        for time in range(-1500, 1500)
    ]
    rows += rng.sample(rows, 200) + rows[1000:1001] * request.param
    df = spark.createDataFrame(pa.Table.from_pylist(rng.sample(rows, len(rows))))
    timeline = Timeline(df, ["key"], ["time"])
    assert timeline.has_heavy_ties == bool(request.param)
    return df, timeline


def test_sliced_aggregates_match_window_functions(skewed):
    (df, timeline), value = skewed, F.col("value")
    aggregates = {
        "last": last_before(value),
        "top": max_before(value),
        "sum": sum_before(value),
    }
    forward_df = timeline.scan(df, distinct=True, **aggregates)
    preceding_window = ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "last": F.last(value, ignorenulls=True).over(preceding_window),
        "top": F.max(value).over(preceding_window),
        "sum": F.zeroifnull(F.sum(value).over(preceding_window)),
        "next": F.lead("time").over(ordered_window()),
    }
    actual_df = timeline.scan(forward_df, reverse=True, next=last_before(F.col("time")))
    assert_same_rows(actual_df, df.distinct().withColumns(expected_columns))


@pytest.mark.parametrize("depth", [3, 700])
def test_lookback_spans_any_number_of_slices(skewed, depth):
    df, timeline = skewed
    padded_df, window = timeline.trailing(df, depth, distinct=True)
    actual_df = (
        padded_df.withColumn("back", F.lag("time", depth).over(window))
        .filter("is_own")
        .select(*df.columns, "back")
    )
    assert_same_rows(
        actual_df,
        df.distinct().withColumn("back", F.lag("time", depth).over(ordered_window())),
    )


def test_hot_keys_are_split_across_window_partitions(skewed):
    df, timeline = skewed
    padded_df, window = timeline.trailing(df, 3, distinct=True)
    assert (
        padded_df.select(F.row_number().over(window).alias("place"))
        .agg(F.max("place"))
        .first()[0]
        < df.count() / 6
    )


def test_duplicates_collapse_per_partition_and_explode_to_original_rows(spark):
    df = spark.range(3000, numPartitions=3).select(
        F.when(F.col("id") % 1000 == 0, F.col("id")).alias("value")
    )
    collapsed_df = fold_copies(df)
    assert sorted(row.copies for row in collapsed_df.collect()) == [
        1,
        1,
        1,
        999,
        999,
        999,
    ]
    assert_same_rows(explode_copies(collapsed_df), df)


def test_hot_trip_in_one_time_bucket_is_joined_across_multiple_tasks(spark):
    positions = make_input_df(
        spark, "vehicle_positions", [position(key, 1) for key in range(20)]
    )
    updates = make_input_df(
        spark, "stop_updates", [update(key, 1) for key in range(3000)]
    )
    with configured(
        spark,
        {
            SHUFFLE_PARTITIONS_KEY: 16,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        sizes = [
            size
            for _, size in track_trips(positions, updates)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(sizes) == 60_000
    assert max(sizes) < 20_000


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_chained_scans_of_skewed_data_do_not_duplicate_subplans(skewed, capsys):
    df, timeline = skewed
    for i in range(4):
        df = timeline.scan(df, **{f"last_{i}": last_before(F.col("value"))})
    plan = get_query_plan(df, capsys)
    assert count_operators("Scan", plan) == 2
    assert count_operators("Exchange", plan) <= 3


@pytest.mark.parametrize(
    "query", [tracking.live_trip_board, tracking.board_route_filter]
)
def test_board_broadcasts_only_top_n_results(spark, sample_dir, capsys, query):
    broadcast_inputs = re.findall(
        r"BroadcastExchange \(\d+\)\n\W*(\w+)",
        get_query_plan(query(spark, sample_dir), capsys),
    )
    assert set(broadcast_inputs) == {"TakeOrderedAndProject"}


def test_rolling_scores_use_one_shuffle_and_prune_columns(spark, sample_dir, capsys):
    plan = get_query_plan(anomalies.anomaly_top_residuals(spark, sample_dir), capsys)
    assert (
        count_operators("Exchange", plan),
        count_operators("TakeOrderedAndProject", plan),
    ) == (1, 1)
    assert "arrival_time" not in plan


def test_filters_do_not_duplicate_decode_udf(spark, sample_dir, capsys):
    stops_df = stop_rows(
        decode_records(read_input(spark, sample_dir, "update_topic"), UPDATE_TOPIC)
    )
    assert (
        count_operators(
            "ArrowEvalPython",
            get_query_plan(stops_df.filter("route_id = 'X1'"), capsys),
        )
        == 1
    )


def test_rank_limit_precedes_shuffle_and_filters_are_pushed_down(
    spark, sample_dir, capsys
):
    plan = get_query_plan(service.stop_next_arrivals(spark, sample_dir), capsys)
    assert "3, Partial" in plan
    assert "LessThanOrEqual(ingest_ts" in plan


@pytest.mark.parametrize(
    "query", [tracking.position_latest_delay, tracking.tracking_match_coverage]
)
def test_match_queries_avoid_joins(spark, sample_dir, capsys, query):
    assert "Join" not in get_query_plan(query(spark, sample_dir), capsys)


def max_partition_rows(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("trips", [200, 1], ids=["many calls", "one hot call"])
def test_prediction_versions_parallelism_scales_with_row_count(spark, tmp_path, trips):
    rows = [
        update(key, key, trip_id=f"T{key % trips}", arrival_delay=key // trips // 3 % 2)
        for key in range(2000)
    ]
    with configured(spark, {TASK_ROWS_CONF: 100, MIN_SLICE_ROWS_CONF: 100}):
        versions_df = build_prediction_versions(
            make_input_df(spark, "stop_updates", rows)
        )
        assert max_partition_rows(versions_df) < versions_df.count() / 4
    reference_db = database(tmp_path, stop_updates=table("stop_updates", rows))
    assert_same_rows(versions_df, reference_db.sql(upkeep_sql.PREDICTION_VERSIONS))


def test_lookback_parallelism_scales_with_row_count(spark):
    df = spark.range(2000).select(
        F.greatest(F.col("id") % 40, F.lit(20)).alias("key"), F.col("id").alias("time")
    )
    with configured(spark, {TASK_ROWS_CONF: 100, MIN_SLICE_ROWS_CONF: 100}):
        padded_df, window = Timeline(df, ["key"], ["time"]).trailing(df, 3)
    actual_df = (
        padded_df.withColumn("back", F.lag("time", 3).over(window))
        .filter("is_own")
        .select(*df.columns, "back")
    )
    assert max_partition_rows(actual_df) < 500
    assert_same_rows(
        actual_df, df.withColumn("back", F.lag("time", 3).over(ordered_window()))
    )


@pytest.mark.parametrize(
    ("trips", "shuffles"), [(100, 1), (1, 2)], ids=["many trips", "one hot trip"]
)
def test_match_coverage_parallelism_scales_with_row_count(
    spark, tmp_path, capsys, trips, shuffles
):
    def make_trip_fields(key: int) -> dict:
        return {
            "trip_id": f"T{key % trips}",
            "route_id": f"R{key % 7}",
            "start_date": f"2025030{key % 3 + 1}",
        }

    rows = {
        "vehicle_positions": [
            position(key, 6 * key, **make_trip_fields(key))
            for key in (*range(450), *range(50))
        ],
        "stop_updates": [
            update(key, 3 * key, **make_trip_fields(key)) for key in range(1000)
        ],
    }
    with configured(spark, {TASK_ROWS_CONF: 100, MIN_SLICE_ROWS_CONF: 100}):
        coverage_df = compute_match_coverage(
            *(make_input_df(spark, name, rows[name]) for name in rows)
        )
    assert (
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(coverage_df, capsys))
        == ["20"] * shuffles
    )
    reference_db = database(
        tmp_path, **{name: table(name, rows[name]) for name in rows}
    )
    assert_same_rows(coverage_df, reference_db.sql(tracking_sql.MATCH_COVERAGE))
