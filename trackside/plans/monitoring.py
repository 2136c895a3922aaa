"""Queries that replay a flat table through a streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.schemas import RUN_KEY
from trackside.session import new_work_dir
from trackside.sources.tables import get_input_path, open_table
from trackside.streaming import positions, routes
from trackside.streaming.runner import wait_for


def route_delay_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays per route in five-minute tumbling windows, alerting when the mean exceeds five minutes."""
    work_dir = new_work_dir(spark, "delay-windows")
    job = routes.DelayWindows(spark, work_dir, f"{work_dir}/progress")
    wait_for(job.start(get_input_path(data_dir, "stop_updates")))
    return job.read()


def active_trips_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips per route in ten-minute windows that slide every five minutes."""
    work_dir = new_work_dir(spark, "active-trips")
    job = routes.ActiveTrips(spark, work_dir, f"{work_dir}/progress")
    wait_for(job.start(get_input_path(data_dir, "vehicle_positions")))
    return job.read()


def smoothed_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's exponentially smoothed delay at the end of every hour, and its peak during the hour."""
    work_dir = new_work_dir(spark, "smoothed-delays")
    job = routes.SmoothedDelays(spark, work_dir, f"{work_dir}/progress")
    wait_for(job.start(get_input_path(data_dir, "stop_updates")))
    return job.read()


def trip_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each trip's positions, closing a session after more than ten minutes of inactivity."""
    work_dir = new_work_dir(spark, "sessions")
    job = positions.TripSessionizer(spark, work_dir, f"{work_dir}/progress")
    wait_for(job.start(get_input_path(data_dir, "vehicle_positions")))
    return job.read()


def position_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate positions by dropping the unchanged reports that polling republishes."""
    work_dir = new_work_dir(spark, "distinct-reports")
    source_path = get_input_path(data_dir, "vehicle_positions")
    wait_for(
        positions.start_report_dedup(
            spark, source_path, work_dir, f"{work_dir}/progress"
        )
    )
    return open_table(
        spark, work_dir, "distinct_reports", positions.DISTINCT_REPORTS
    ).read()


def vehicle_transitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for every change in a train's stop or status."""
    work_dir = new_work_dir(spark, "transitions")
    source_path = get_input_path(data_dir, "vehicle_positions")
    wait_for(
        positions.start_transitions(
            spark, source_path, work_dir, f"{work_dir}/progress"
        )
    )
    return open_table(
        spark, work_dir, "vehicle_transitions", positions.TRANSITIONS
    ).read()


def late_positions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order positions, which arrived after a newer position for the same train."""
    work_dir = new_work_dir(spark, "late-positions")
    source_path = get_input_path(data_dir, "vehicle_positions")
    wait_for(
        positions.start_late_position_routing(
            spark, source_path, work_dir, f"{work_dir}/progress"
        )
    )
    late_df = open_table(
        spark, work_dir, "late_positions", positions.LATE_POSITIONS
    ).read()
    return late_df.select(
        "record_id", *RUN_KEY, "ingest_ts", "event_timestamp", "seconds_behind"
    )


def trip_state_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each trip's latest position into a state table and return it, so the board need not scan history."""
    work_dir = new_work_dir(spark, "trip-states")
    source_path = get_input_path(data_dir, "vehicle_positions")
    wait_for(
        positions.start_trip_state_upsert(
            spark, source_path, work_dir, f"{work_dir}/progress"
        )
    )
    states_df = positions.open_trip_state_table(spark, work_dir).read()
    return states_df.select(
        "trip_id",
        "record_id",
        "route_id",
        "start_date",
        F.col("stop_id").alias("current_stop_id"),
        "current_stop_sequence",
        "current_status",
        "event_timestamp",
    )
