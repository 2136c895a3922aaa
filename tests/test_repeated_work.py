"""Tests that streaming jobs avoid redundant reads and recomputation and handle edge-case rows correctly."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import (
    START_SECOND,
    make_input_df,
    position,
    record,
    update,
    make_update_entity,
    make_vehicle_entity,
)
from tests.test_pages import expected_board_changes
from trackside.operators import board, timeline
from trackside.operators.entities import decode_records, stop_rows, vehicle_rows
from trackside.operators.groups import ROWS_PER_SALT_CONF, SALT_COLUMN
from trackside.operators.refreshes import (
    find_latest_pair_candidates,
    get_pairs_per_refresh,
    build_trip_timeline,
)
from trackside.operators.tracking import find_matching_pairs
from trackside.plans import tracking
from trackside.schemas import UPDATE_TOPIC, VEHICLE_TOPIC
from trackside.session import configured
from trackside.sources.files import read_parquet
from trackside.sources.merging import MergeOnReadTable
from trackside.streaming import backlog

# Synthetic edge cases: duplicates, missing trip IDs, both payloads set, wrong payload type, no stops and corrupt bytes.
EDGE_CASE_TOPICS = {
    "vehicle_topic": [
        *[record(1, 0, make_vehicle_entity(timestamp=5))] * 2,
        record(2, 40, make_vehicle_entity(None, "S2", timestamp=1)),
        record(3, 70, make_vehicle_entity(timestamp=6) + make_update_entity(999)),
        record(4, 100, make_vehicle_entity(stop_id=None, timestamp=9)),
        record(5, 130, make_update_entity(888)),
        record(6, 5000, None),
    ],
    "update_topic": [
        *[record(1, 10, make_update_entity(10, 20))] * 2,
        record(2, 50, make_update_entity(30, 40, trip_id="")),
        record(3, 670, make_update_entity(50) + make_vehicle_entity(timestamp=99)),
        record(4, 671, make_update_entity(60)),
        record(5, 4000, make_update_entity()),
        record(6, 5000, b"\xff"),
        record(7, 5000, b""),
    ],
}


def with_read_counter(df, rows_read):
    """Wrap ``df`` so that every row read increments the ``rows_read`` accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def make_edge_case_records(spark):
    return (make_input_df(spark, name, rows) for name, rows in EDGE_CASE_TOPICS.items())


def test_board_reads_and_samples_each_batch_once(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    sample_spy = Mock(wraps=timeline._sample)

    def read_parquet_with_counter(session, paths, schema):
        df = read_parquet(session, paths, schema)
        return with_read_counter(df, rows_read) if paths[0].endswith(".parquet") else df

    monkeypatch.setattr(backlog, "read_parquet", read_parquet_with_counter)
    monkeypatch.setattr(timeline, "_sample", sample_spy)
    data_dir = made_up.write_tables(tmp_path, **EDGE_CASE_TOPICS)
    changes_df = tracking.board_refresh_stream(spark, data_dir).withColumn(
        "refresh_ts", F.unix_seconds("refresh_ts")
    )
    assert_same_rows(changes_df, list(expected_board_changes(data_dir)))
    assert (rows_read.value, sample_spy.call_count) == (
        sum(map(len, EDGE_CASE_TOPICS.values())),
        1,
    )


def test_decoding_unioned_topics_matches_decoding_separately(spark):
    vehicles_df, updates_df = make_edge_case_records(spark)
    combined_df = vehicles_df.withColumn("topic", F.lit(VEHICLE_TOPIC)).union(
        updates_df.withColumn("topic", F.lit(UPDATE_TOPIC))
    )
    decoded_vehicles_df = decode_records(vehicles_df, VEHICLE_TOPIC)
    decoded_updates_df = decode_records(updates_df, UPDATE_TOPIC)
    expected_df = decoded_vehicles_df.unionByName(
        decoded_updates_df, allowMissingColumns=True
    )
    assert (
        decode_records(combined_df).select(*expected_df.columns).collect()
        == expected_df.collect()
    )


def test_shared_timeline_does_not_change_refresh_results(spark):
    vehicles_df, updates_df = make_edge_case_records(spark)
    flattened_dfs = vehicle_rows(decode_records(vehicles_df, VEHICLE_TOPIC)), stop_rows(
        decode_records(updates_df, UPDATE_TOPIC)
    )
    pairs_df = find_latest_pair_candidates(*flattened_dfs)
    previous_df = pairs_df.filter(F.unix_seconds("at") <= START_SECOND + 30)
    with configured(spark, {timeline.TASK_ROWS_CONF: 3}):
        trip_timeline = build_trip_timeline(*flattened_dfs)
    result_df = get_pairs_per_refresh(
        find_latest_pair_candidates(*flattened_dfs, trip_timeline),
        previous_df,
        START_SECOND + 60,
        trip_timeline,
    )
    assert (
        sorted(result_df.collect())
        == sorted(
            get_pairs_per_refresh(pairs_df, previous_df, START_SECOND + 60).collect()
        )
        != []
    )


def make_edge_case_flat_tables(spark):
    """Build inputs with skew on missing trip IDs, missing stop IDs, duplicates, an ID collision and an unmatched row."""
    positions = [
        *[position(1, 0, trip_id=None)] * 2,
        position(2, 0, stop_id=None, route_id="R2", current_status=0),
        position(2, 0, stop_id="", route_id=None, current_status=None),
        position(3, 2000, stop_id=None),
    ]
    updates = [
        update(key, 0, trip_id=[None, ""][key % 2], arrival_delay=-key)
        for key in range(40)
    ]
    updates += [update(50, 600, stop_id="", arrival_delay=None)] * 2
    return make_input_df(spark, "vehicle_positions", positions), make_input_df(
        spark, "stop_updates", updates
    )


@pytest.mark.parametrize(("rows_per_salt", "is_salted"), [(5, True), (200, False)])
def test_skewed_keys_are_counted_once_across_multiple_actions(
    spark, rows_per_salt, is_salted
):
    (positions_df, updates_df), rows_read = make_edge_case_flat_tables(
        spark
    ), spark.sparkContext.accumulator(0)
    with configured(spark, {ROWS_PER_SALT_CONF: rows_per_salt}):
        pairs_df = find_matching_pairs(
            positions_df, with_read_counter(updates_df, rows_read)
        )
    assert pairs_df.count() == 2 * 40 + 2 * 2
    assert (pairs_df.select(SALT_COLUMN).distinct().count() > 1) == is_salted
    assert rows_read.value == 3 * updates_df.count()


def test_greatest_matches_preserves_summaries_without_sorting_pairs(spark):
    positions_df, updates_df = make_edge_case_flat_tables(spark)
    pairs_df = find_matching_pairs(positions_df, updates_df)
    max_pairs_df = board.greatest_matches(pairs_df)
    summaries = (
        board.summarize_stops(board.to_trip_pairs(df), updates_df)
        for df in (max_pairs_df, pairs_df)
    )
    actual, expected = (sorted(board.merge_summaries(df).collect()) for df in summaries)
    assert actual == expected
    plan = max_pairs_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan[plan.index("partial_max") : plan.index("SortMergeJoin")]


def test_tracking_merges_one_pair_per_trip_and_stop_into_board(
    spark, tmp_path, monkeypatch
):
    captured_rows = []
    monkeypatch.setattr(
        MergeOnReadTable,
        "merge",
        lambda table, changes_df: captured_rows.extend(changes_df.collect()),
    )
    tracking.trip_tracking_stream(
        spark, made_up.write_tables(tmp_path, **EDGE_CASE_TOPICS)
    )
    pairs = [
        (row.trip_id, row.stop_id, row.pair["update"].arrival_delay)
        for row in captured_rows
        if row.pair
    ]
    assert sorted(pairs) == [("", "S2", 40), ("T1", "S1", 50)]
