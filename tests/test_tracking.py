"""Tests for the ten-minute interval join (batch and streaming) and the trip board built on it."""

import time

import pytest

from tests import by_hand, made_up
from tests.comparing import assert_same_rows, database, records
from tests.made_up import (
    START_SECOND,
    add_stream_file,
    make_input_df,
    position,
    record,
    update,
    make_update_entity,
    make_vehicle_entity,
)
from trackside.functions.times import DAY, HOUR
from trackside.jobs.backfill import backfill_tracking
from trackside.jobs.pages import build_board_page
from trackside.operators import board
from trackside.operators.tracking import track_trips
from trackside.plans import tracking, tracking_sql
from trackside.sources.tables import get_input_path, open_table
from trackside.streaming.runner import wait_for
from trackside.streaming.tracking import start_trip_tracking, start_watermarked_tracking


def make_input_dfs(spark, positions, updates):
    return make_input_df(spark, "vehicle_positions", positions), make_input_df(
        spark, "stop_updates", updates
    )


def load_decoded_topics(data_dir):
    positions = made_up.table(
        "vehicle_positions",
        by_hand.flatten_positions(by_hand.load(data_dir, "vehicle_topic")),
    )
    updates = made_up.table(
        "stop_updates",
        by_hand.flatten_stop_updates(by_hand.load(data_dir, "update_topic")),
    )
    return database(data_dir, vehicle_positions=positions, stop_updates=updates)


def expected_tracked_pairs(data_dir):
    return records(load_decoded_topics(data_dir).sql(tracking_sql.TRACKED_PAIRS))


def test_join_bounds_are_inclusive_to_the_microsecond_across_time_buckets(spark):
    offsets = [-600.000001, -600, 0, 600, 600.000001]
    timestamps = [0, 0.000001, 599.999999, 600, 1199.999999]
    positions = [
        position(key, timestamp, trip_id=str(timestamp))
        for key, timestamp in enumerate(timestamps)
    ]
    updates = [
        update(key, timestamp + offset, trip_id=str(timestamp), arrival_delay=key)
        for timestamp in timestamps
        for key, offset in enumerate(offsets)
    ]
    pairs = track_trips(*make_input_dfs(spark, positions, updates)).collect()
    assert sorted((row.trip_id, row.arrival_delay) for row in pairs) == sorted(
        (str(timestamp), key) for timestamp in timestamps for key in (1, 2, 3)
    )


def test_null_and_empty_trip_ids_match_each_other_once(spark):
    positions = [
        position(1, 0, trip_id=None, start_date="20250101"),
        position(2, 0, trip_id=""),
    ]
    updates = [
        update(key, 0, trip_id=[None, ""][key % 2], arrival_delay=key)
        for key in range(20)
    ]
    pairs = track_trips(*make_input_dfs(spark, positions, updates)).collect()
    assert sorted(row.arrival_delay for row in pairs) == sorted([*range(20)] * 2)


@pytest.mark.parametrize(
    "query", [tracking.trip_tracking_stream, tracking.trip_tracking_watermark_stream]
)
def test_stream_matches_batch_join_of_decoded_topics(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), expected_tracked_pairs(data_dir))


def read_state_store_timestamps(spark, checkpoint_dir):
    left, right = (
        spark.read.load(str(checkpoint_dir), "statestore", joinSide=side)
        for side in ("left", "right")
    )
    return left.select("value.ingest_ts").union(right.select("value.ingest_ts"))


def append_and_run_stream(spark, folder, start_stream, vehicles, updates):
    sources = add_stream_file(folder / "v", "vehicle_topic", vehicles), add_stream_file(
        folder / "u", "update_topic", updates
    )
    wait_for(start_stream(spark, *sources, str(folder), f"{folder}/progress"))
    pairs = open_table(spark, str(folder), "trip_tracking").read().collect()
    return sorted((row.event_timestamp, row.arrival_delay) for row in pairs)


@pytest.mark.parametrize("start", [start_trip_tracking, start_watermarked_tracking])
def test_stream_joins_late_records_across_restarts(spark, tmp_path, start):
    def run_batch(vehicles, updates):
        return append_and_run_stream(spark, tmp_path, start, vehicles, updates)

    run_batch(
        [record(1, 0, make_vehicle_entity(timestamp=1))],
        [record(1, 1800, make_update_entity(10))],
    )
    assert (
        run_batch(
            [record(2, 5 * HOUR, make_vehicle_entity("other"))],
            [record(2, 5 * HOUR, make_update_entity(30))],
        )
        == []
    )
    late_batch = [record(3, 1800, make_vehicle_entity(timestamp=2))], [
        record(3, 600, make_update_entity(20))
    ]
    assert run_batch(*late_batch) == [(1, 20), (2, 10)]


def test_watermarked_stream_evicts_expired_state(spark, tmp_path):
    for record_id, timestamp in enumerate([0, 90_000, 90_000]):
        batch = [record(record_id, timestamp, make_vehicle_entity())], [
            record(record_id, timestamp, make_update_entity(10))
        ]
        append_and_run_stream(spark, tmp_path, start_watermarked_tracking, *batch)
    state_rows = records(read_state_store_timestamps(spark, tmp_path / "progress"))
    assert {row["ingest_ts"] for row in state_rows} == {made_up.at(90_000)}


def test_batch_does_not_read_or_rewrite_state_outside_join_window(spark, tmp_path):
    def run_batch(record_id, timestamp):
        batch = [record(record_id, timestamp, make_vehicle_entity())], [
            record(record_id, timestamp, make_update_entity(record_id))
        ]
        return append_and_run_stream(spark, tmp_path, start_trip_tracking, *batch)

    run_batch(1, 0)
    (state_file,) = (tmp_path / "progress" / "seen").rglob("*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    state_file.write_bytes(b"unreadable")
    assert run_batch(2, 3 * HOUR) == [(0, 1), (0, 2)]
    assert state_file.read_bytes() == b"unreadable"


def test_lateness_threshold_evicts_old_partitions_and_logs_late_records(
    spark, tmp_path, caplog
):
    def append_batch(record_id, timestamp):
        return (
            add_stream_file(
                tmp_path / "v",
                "vehicle_topic",
                [record(record_id, timestamp, make_vehicle_entity())],
            ),
            add_stream_file(
                tmp_path / "u",
                "update_topic",
                [record(record_id, timestamp, make_update_entity(record_id))],
            ),
        )

    for record_id, timestamp in enumerate([0, DAY, DAY - 100]):
        wait_for(
            start_trip_tracking(
                spark,
                *append_batch(record_id, timestamp),
                str(tmp_path),
                f"{tmp_path}/progress",
                lateness=60,
            )
        )
    day_partitions = [
        folder.name for folder in (tmp_path / "progress" / "seen").glob("day=*")
    ]
    assert day_partitions == [f"day={START_SECOND // DAY + 1}"]
    assert open_table(spark, str(tmp_path), "trip_tracking").read().count() == 5
    assert caplog.text.count("records came over 60 seconds late") == 1


def test_board_page_matches_reference_query(spark, data_dir, tmp_path):
    sources = get_input_path(data_dir, "vehicle_topic"), get_input_path(
        data_dir, "update_topic"
    )
    wait_for(
        start_trip_tracking(spark, *sources, str(tmp_path), f"{tmp_path}/progress")
    )
    board_df = build_board_page(spark, str(tmp_path), tracking.REPORT_TIME)["trips"]
    assert_same_rows(
        board_df,
        load_decoded_topics(data_dir).sql(tracking_sql.FORMATTED_BOARD),
        ordered=True,
    )


def test_backfill_replaces_previous_backfill_and_preserves_streamed_rows(
    spark, tmp_path
):
    positions, updates = make_input_dfs(
        spark, [position(1, 0)], [update(1, 0), update(2, 1)]
    )
    open_table(spark, str(tmp_path), "trip_tracking").append(
        track_trips(positions, updates).limit(1), "streamed"
    )
    counts = [
        backfill_tracking(positions, updates.limit(size), str(tmp_path)).count()
        for size in (2, 2, 0)
    ]
    assert counts == [3, 3, 1]


def test_board_shows_latest_matched_position_with_its_latest_update(spark):
    positions = [
        position(1, 0, current_status=0),
        position(2, 60),
        position(3, 120, stop_id="unmatched"),
    ]
    updates = [
        update(1, -5000, arrival_delay=1, arrival_time=START_SECOND + 100),
        update(2, 0, arrival_delay=2, arrival_time=0),
        update(3, 660, arrival_delay=125, arrival_time=0),
        update(4, 661, arrival_delay=4, arrival_time=0),
    ]
    board_df = board.format_board(
        board.trip_states(*make_input_dfs(spark, positions, updates)), START_SECOND
    )
    assert [tuple(row) for row in board_df.collect()] == [
        ("R1", "T1", "S1", "🔴 At Stop", "2m 5s late", "in 3m")
    ]


def test_board_uses_current_time_by_default(spark):
    upcoming_arrival = update(1, 0, arrival_time=int(time.time()) + 6000)
    row = board.format_board(
        board.trip_states(*make_input_dfs(spark, [position(1, 0)], [upcoming_arrival]))
    ).first()
    assert row.time_to_stop in ("in 98m", "in 99m", "in 100m")


def test_route_filter_applies_to_latest_position_and_is_skipped_when_empty(spark):
    positions = [position(1, 0, route_id="old"), position(2, 1, route_id="new")]
    input_dfs = make_input_dfs(spark, positions, [update(1, 0)])
    assert [
        board.trip_states(*input_dfs, routes).count()
        for routes in (["old"], ["new", "other"], [])
    ] == [0, 1, 1]


def test_board_from_tables_keeps_trips_without_stored_arrival(spark):
    positions, updates = make_input_dfs(spark, [position(1, 0)], [update(1, 0)])
    states_df = board.trip_states_from_tables(
        track_trips(positions, updates), updates.limit(0)
    )
    assert board.format_board(states_df).first().time_to_stop == "—"
