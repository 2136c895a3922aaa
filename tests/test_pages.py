"""Tests for serving dashboard pages and for the board's per-refresh changelog."""

import math

from pyspark.sql import functions as F

from tests import by_hand
from tests.comparing import assert_same_rows, records
from tests.made_up import (
    add_stream_file,
    make_input_df,
    position,
    record,
    update,
    make_update_entity,
    make_vehicle_entity,
)
from tests.test_tracking import load_decoded_topics
from trackside import cli
from trackside.jobs import pages
from trackside.jobs.backfill import backfill_board
from trackside.plans import tracking
from trackside.plans.common_sql import POSITIONS_WITH_DEFAULTS, UPDATES_WITH_DEFAULTS
from trackside.schemas import STOP_ORDER, TRIP_DELAY_ANOMALIES
from trackside.sources.database import get_database_url
from trackside.sources.tables import open_table
from trackside.streaming.board import BoardRefresher


def expected_board_changes(data_dir):
    db = load_decoded_topics(data_dir)
    updates = sorted(
        records(db.sql(UPDATES_WITH_DEFAULTS)),
        key=lambda row: [row[name] for name in STOP_ORDER],
    )
    updates_by_key = by_hand.grouped(updates, "trip_id", "stop_id")
    pairs = []
    latest_by_trip = {}
    for report in records(db.sql(POSITIONS_WITH_DEFAULTS)):
        predictions = updates_by_key.get((report["trip_id"], report["stop_id"]), [])
        for index, prediction in enumerate(predictions):
            if (
                abs((report["ingest_ts"] - prediction["ingest_ts"]).total_seconds())
                <= 600
            ):
                refresh_ts = (
                    math.ceil(
                        max(report["ingest_ts"], prediction["ingest_ts"]).timestamp()
                        / 30
                    )
                    * 30
                )
                board_row = {
                    **by_hand.select_fields(report, "trip_id", "route_id"),
                    "current_stop_id": report["stop_id"],
                    "current_status": report["current_status"],
                    **by_hand.select_fields(
                        prediction, "arrival_delay", "departure_delay"
                    ),
                    "event_timestamp": report["event_timestamp"],
                    "scheduled_arrival": predictions[0]["arrival_time"],
                }
                sort_key = (
                    report["event_timestamp"],
                    report["ingest_ts"],
                    report["record_id"],
                    index,
                )
                pairs.append(
                    {
                        "second": refresh_ts,
                        "trip_id": report["trip_id"],
                        "rank": sort_key,
                        "shown": board_row,
                    }
                )
    for (refresh_ts, trip_id), new_pairs in sorted(
        by_hand.grouped(pairs, "second", "trip_id").items()
    ):
        previous = latest_by_trip.get(trip_id)
        latest_by_trip[trip_id] = max(
            new_pairs + [previous] * bool(previous), key=lambda pair: pair["rank"]
        )
        if previous is None or previous["shown"] != latest_by_trip[trip_id]["shown"]:
            yield {"refresh_ts": refresh_ts, **latest_by_trip[trip_id]["shown"]}


def test_board_changes_match_all_pairs_reference(spark, data_dir):
    changes_df = tracking.board_refresh_stream(spark, data_dir).withColumn(
        "refresh_ts", F.unix_seconds("refresh_ts")
    )
    assert_same_rows(changes_df, list(expected_board_changes(data_dir)))


def test_refresher_filters_routes_and_uses_display_column_names(spark, tmp_path):
    vehicle_source = add_stream_file(
        tmp_path / "v",
        "vehicle_topic",
        [record(1, 0, make_vehicle_entity(current_status=1))],
    )
    update_source = add_stream_file(
        tmp_path / "u", "update_topic", [record(1, 1, make_update_entity(45))]
    )
    for routes, expected_count in (["R1"], 1), (["R2"], 0):
        page_dir = f"{tmp_path}/{routes[0]}"
        BoardRefresher(spark, page_dir, f"{tmp_path}/progress").run(
            vehicle_source, update_source, routes
        )
        trips_df = spark.read.parquet(f"{page_dir}/trips").drop("load")
        assert trips_df.columns == [
            "Route",
            "Trip ID",
            "Current Stop",
            "Status",
            "Delay",
            "Time to Stop",
        ]
        assert [row[:5] for row in trips_df.collect()] == [
            ("R1", "T1", "S1", "🔴 At Stop", "45s late")
        ] * expected_count
        assert (
            spark.read.parquet(f"{page_dir}/headline").first()["Active Trips"]
            == expected_count
        )


def test_anomaly_page_has_headline_for_empty_table(spark, tmp_path):
    page_tables = pages.build_anomalies_page(
        open_table(spark, str(tmp_path), "trip_delay_anomalies").read()
    )
    assert tuple(page_tables["headline"].first()) == (0, 0, 0, "—")


def test_anomaly_page_reads_database_in_parallel(spark):
    url = get_database_url(spark)
    delay = F.nullifzero((F.col("id") - 100) * 30).cast("int")
    scores_df = spark.range(400).select(
        F.col("id").alias("record_id"), delay.alias("arrival_delay")
    )
    table = open_table(spark, url, "trip_delay_anomalies", scores_df.schema)
    table.create()
    table.append(scores_df, "first")
    stored_df = pages.read_anomaly_scores(spark, url)
    assert stored_df.columns == TRIP_DELAY_ANOMALIES.names
    assert stored_df.select(F.spark_partition_id()).distinct().count() > 8
    assert_same_rows(stored_df.select(*scores_df.columns), scores_df)


def test_refresh_loop_logs_failure_keeps_previous_page_and_continues(
    spark, tmp_path, caplog
):
    id_exprs = [F.lit(1), F.raise_error("no table"), F.lit(3)]
    observed_ids = []

    def refresh():
        pages.export_page(
            {"part": spark.range(1).select(id_exprs.pop(0).cast("long").alias("id"))},
            str(tmp_path),
        )

    def fake_wait(seconds_left):
        assert 0 < seconds_left <= 30
        observed_ids.extend(
            row.id
            for row in open_table(spark, str(tmp_path), "part", spark.range(0).schema)
            .read()
            .collect()
        )
        return not id_exprs

    pages.refresh_periodically(refresh, 30, fake_wait)
    assert observed_ids == [1, 1, 3]
    assert "the page could not be refreshed" in caplog.text


def test_board_command_prints_all_trips_without_truncation(spark, tmp_path, capsys):
    trips = [f"{'long-name-' * 6}{index}" for index in range(1200)]
    positions_df = make_input_df(
        spark,
        "vehicle_positions",
        [position(key, 0, trip_id=trip) for key, trip in enumerate(trips)],
    )
    updates_df = make_input_df(
        spark,
        "stop_updates",
        [update(key, 0, trip_id=trip) for key, trip in enumerate(trips)],
    )
    backfill_board(positions_df, updates_df, str(tmp_path))
    cli.main(["board", f"--target={tmp_path}"])
    assert set(trips) <= set(capsys.readouterr().out.split())
