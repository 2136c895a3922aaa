"""Test that streams ingest every file and that order-dependent jobs process their backlog in order."""

import os
import time

import pytest

from tests import by_hand
from tests.comparing import assert_same_rows, records
from tests.made_up import (
    add_stream_file,
    record,
    make_update_entity,
    make_vehicle_entity,
)
from trackside.functions.times import DAY
from trackside.plans import anomalies
from trackside.schemas import STOP_ORDER, STOP_UPDATES
from trackside.session import configured
from trackside.sources.streams import BATCH_BYTES_KEY, read_stream
from trackside.sources.tables import get_input_path, open_table, read_input
from trackside.sources.versioned import VersionedTable
from trackside.streaming.backlog import (
    STEP_ROWS_KEY,
    open_out_of_order_table,
    start_ordered_job,
)
from trackside.streaming.detector import start_anomaly_detector
from trackside.streaming.ingest import start_vehicle_ingest
from trackside.streaming.runner import JobsFailedError, wait_for


def test_ingests_files_regardless_of_modification_time(spark, tmp_path):
    for index, age in enumerate([0, 9 * DAY, 5000 * DAY]):
        source = add_stream_file(
            tmp_path / "topic",
            "vehicle_topic",
            [record(index, 0, make_vehicle_entity())],
        )
        os.utime(f"{source}/{index + 1}.parquet", (time.time() - age,) * 2)
        wait_for(
            start_vehicle_ingest(spark, source, str(tmp_path), f"{tmp_path}/progress")
        )
    assert open_table(spark, str(tmp_path), "processed_vehicle").read().count() == 3


def test_backlog_is_processed_in_ordered_bounded_steps_and_resumes_after_failure(
    spark, awkward_dir, tmp_path
):
    backlog_df = read_stream(
        spark,
        get_input_path(awkward_dir, "stop_updates"),
        STOP_UPDATES,
        whole_backlog=True,
    )
    state_table = VersionedTable(spark, f"{tmp_path}/state", STOP_UPDATES)
    steps = []
    pending_errors = [OSError("power cut")]

    def process_step(step_df, load_id):
        if len(steps) == 2 and pending_errors:
            raise pending_errors.pop()
        steps.append(sorted(step_df.select(*STOP_ORDER).collect()))
        state_table.write(step_df.limit(0), load_id)

    with configured(spark, {STEP_ROWS_KEY: 300}), pytest.raises(JobsFailedError):
        wait_for(
            start_ordered_job(
                "replay", backlog_df, process_step, str(tmp_path), state_table
            )
        )
    wait_for(
        start_ordered_job(
            "replay", backlog_df, process_step, str(tmp_path), state_table
        )
    )
    assert max(map(len, steps)) == 300
    expected_df = read_input(spark, awkward_dir, "stop_updates").select(*STOP_ORDER)
    assert [row for step in steps for row in step] == sorted(expected_df.collect())


def test_scores_are_independent_of_file_and_step_boundaries(
    spark, sample_dir, tmp_path
):
    rows = sorted(
        by_hand.load(sample_dir, "update_topic"), key=lambda row: row["record_id"]
    )
    for part in reversed(range(4)):
        source = add_stream_file(
            tmp_path / "topic",
            "update_topic",
            rows[len(rows) * part // 4 : len(rows) * (part + 1) // 4],
        )
    with configured(spark, {STEP_ROWS_KEY: len(rows) // 3, BATCH_BYTES_KEY: 1}):
        wait_for(
            start_anomaly_detector(spark, source, str(tmp_path), f"{tmp_path}/progress")
        )
    scores_table = open_table(spark, str(tmp_path), "trip_delay_anomalies")
    assert len(scores_table.loads()) >= 3
    assert_same_rows(
        scores_table.read().drop("ingest_ts"),
        anomalies.delay_anomaly_stream(spark, sample_dir),
    )


def test_out_of_order_record_is_scored_and_recorded(spark, tmp_path, caplog):
    for batch in [(1, 100)], [(2, 99), (3, 100), (4, 101)]:
        source = add_stream_file(
            tmp_path / "topic",
            "update_topic",
            [record(*id_and_time, make_update_entity(5)) for id_and_time in batch],
        )
        wait_for(
            start_anomaly_detector(spark, source, str(tmp_path), f"{tmp_path}/progress")
        )
    assert open_table(spark, str(tmp_path), "trip_delay_anomalies").read().count() == 4
    assert [
        row["record_id"]
        for row in records(
            open_out_of_order_table(spark, f"{tmp_path}/progress").read()
        )
    ] == [2]
    assert "1 rows came out of order" in caplog.text
