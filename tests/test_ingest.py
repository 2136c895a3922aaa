"""Tests for entity flattening and the vehicle and stop update ingest jobs."""

import time

import pytest

from tests import by_hand, wire_by_hand
from tests.comparing import assert_same_rows, records
from tests.made_up import (
    MALFORMED_ENTITIES,
    add_stream_file,
    make_input_df,
    record,
    make_update_entity,
    make_vehicle_entity,
)
from tests.wire_by_hand import encode
from trackside.jobs.backfill import quarantine_records
from trackside.operators.entities import decode_records, stop_rows, vehicle_rows
from trackside.plans import ingest
from trackside.schemas import (
    PROCESSED_STOP_UPDATES,
    PROCESSED_VEHICLE,
    UPDATE_TOPIC,
    VEHICLE_TOPIC,
)
from trackside.streaming.ingest import JobOutput, start_vehicle_ingest
from trackside.streaming.runner import wait_for

TRIP = {
    "trip_id": "T7",
    "route_id": "Q",
    "start_time": "25:10:00",
    "start_date": "20250306",
}


def flatten(spark, topic, *entities):
    flatten_fn, schema = (
        (vehicle_rows, PROCESSED_VEHICLE)
        if topic == VEHICLE_TOPIC
        else (stop_rows, PROCESSED_STOP_UPDATES)
    )
    source_df = make_input_df(
        spark,
        "vehicle_topic",
        [record(index, 0, encode(entity)) for index, entity in enumerate(entities)],
    )
    return [
        tuple(row)
        for row in flatten_fn(decode_records(source_df, topic))
        .select(*schema.names)
        .collect()
    ]


def fill_defaults(rows, schema):
    type_defaults = {
        column.name: {"string": "", "boolean": False}.get(column.dataType.typeName(), 0)
        for column in schema
    }
    defaults = {
        name: 2 if name == "current_status" else value
        for name, value in type_defaults.items()
    }
    return [
        {
            name: value if row.get(name) is None else row[name]
            for name, value in defaults.items()
        }
        for row in rows
    ]


def test_vehicles_flatten_with_defaults(spark):
    stop_fields = {"stop_id": "Q04N", "current_stop_sequence": 4, "current_status": 0}
    vehicle = {"trip": TRIP, **stop_fields, "timestamp": 1741280000}
    entities = (
        {"id": "a", "is_deleted": True, "vehicle": vehicle},
        {"vehicle": {}},
        {"id": "c", "trip_update": {}},
    )
    assert flatten(spark, VEHICLE_TOPIC, *entities) == [
        ("a", True, "T7", "Q", "25:10:00", "20250306", "Q04N", 4, 0, 1741280000),
        ("", False, "", "", "", "", "", 0, 2, 0),
    ]


def test_updates_flatten_to_one_row_per_stop(spark):
    events = {
        "arrival": {"delay": -20, "time": 1741280100},
        "departure": {"delay": 15, "time": 1741280160},
    }
    stops = [{"stop_sequence": 4, "stop_id": "Q04N", **events}, {}]
    entities = (
        {"id": "a", "trip_update": {"trip": TRIP, "stop_time_update": stops}},
        {"id": "no stops", "trip_update": {"trip": TRIP}},
        {"id": "no update", "vehicle": {"trip": TRIP}},
        {
            "id": "trip of the vehicle",
            "vehicle": {"trip": TRIP},
            "trip_update": {"stop_time_update": [{}]},
        },
    )
    assert flatten(spark, UPDATE_TOPIC, *entities) == [
        ("a", "T7", "Q", "20250306", 4, "Q04N", -20, 1741280100, 15, 1741280160),
        ("a", "T7", "Q", "20250306", 0, "", 0, 0, 0, 0),
        ("trip of the vehicle", "", "", "", 0, "", 0, 0, 0, 0),
    ]


def test_vehicle_stream_matches_reference_decoder(spark, data_dir):
    expected = fill_defaults(
        by_hand.flatten_positions(by_hand.load(data_dir, "vehicle_topic")),
        PROCESSED_VEHICLE,
    )
    assert_same_rows(ingest.vehicle_ingest_stream(spark, data_dir), expected)


def test_update_stream_matches_reference_decoder(spark, data_dir):
    expected = fill_defaults(
        by_hand.flatten_stop_updates(by_hand.load(data_dir, "update_topic")),
        PROCESSED_STOP_UPDATES,
    )
    assert_same_rows(ingest.stop_update_ingest_stream(spark, data_dir), expected)


def test_quarantine_matches_reference_decoder(spark, data_dir):
    expected = []
    topics = (VEHICLE_TOPIC, "vehicle_topic", "vehicle"), (
        UPDATE_TOPIC,
        "update_topic",
        "trip_update",
    )
    for topic, table_name, payload_field in topics:
        for row in by_hand.load(data_dir, table_name):
            value = row.pop("value")
            entity = wire_by_hand.decode(value)
            if entity is None or entity[payload_field] is None:
                reason = (
                    "null_value"
                    if value is None
                    else "bad_bytes" if entity is None else "wrong_kind"
                )
                expected.append(
                    {"topic": topic, **row, "reason": reason, "value": value}
                )
    assert_same_rows(ingest.topic_bad_records(spark, data_dir), expected)


def test_quarantine_is_idempotent(spark, tmp_path):
    first = record(1, 0, None)
    second = record(2, 0, None)
    for rows, expected in ([first], 2), ([first], 2), ([first, second], 4):
        topic_df = make_input_df(spark, "vehicle_topic", rows)
        assert quarantine_records(topic_df, topic_df, str(tmp_path)).count() == expected


def test_stream_quarantines_invalid_records_with_raw_bytes(spark, tmp_path):
    values = [make_vehicle_entity(), None, MALFORMED_ENTITIES[0], make_update_entity(5)]
    source = add_stream_file(
        tmp_path / "topic",
        "vehicle_topic",
        [record(key, 0, value) for key, value in enumerate(values)],
    )
    wait_for(
        start_vehicle_ingest(spark, source, str(tmp_path), str(tmp_path / "progress"))
    )
    output = JobOutput(spark, str(tmp_path), "processed_vehicle")
    assert output.table.read().schema == PROCESSED_VEHICLE
    assert output.table.read().count() == 1
    rejects = records(output.rejects.read().orderBy("record_id"))
    assert [row["reason"] for row in rejects] == [
        "null_value",
        "bad_bytes",
        "wrong_kind",
    ]
    assert [row["value"] for row in rejects] == values[1:]


def test_continuous_job_ingests_new_records(spark, tmp_path):
    source = add_stream_file(
        tmp_path / "topic",
        "vehicle_topic",
        [record(1, 0, make_vehicle_entity("first"))],
    )
    query = start_vehicle_ingest(
        spark, source, str(tmp_path), str(tmp_path / "progress"), continuous=True
    )

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / "progress" / "commits" / str(batch_id)).exists():
            if query.awaitTermination(0.1) or time.monotonic() > deadline:
                pytest.fail(f"batch {batch_id} was not committed")

    try:
        wait_for_commit(0)
        add_stream_file(
            tmp_path / "topic",
            "vehicle_topic",
            [record(2, 1, make_vehicle_entity("second"))],
        )
        wait_for_commit(1)
    finally:
        query.stop()
    stored_df = JobOutput(spark, str(tmp_path), "processed_vehicle").table.read()
    assert sorted(row.trip_id for row in stored_df.collect()) == ["first", "second"]
