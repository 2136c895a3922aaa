"""Queries that join positions with stop updates to build the tracking table and the live board."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackside.jobs.backfill import backfill_board, backfill_tracking
from trackside.jobs.pages import build_board_page
from trackside.operators import board, tracking
from trackside.session import new_work_dir
from trackside.sources.tables import (
    get_input_path,
    open_table,
    read_flat_tables,
    read_input,
)
from trackside.streaming.board import BoardRefresher
from trackside.streaming.runner import wait_for
from trackside.streaming.tracking import (
    DEFAULT_LATENESS,
    UntrackedPositions,
    start_trip_tracking,
    start_watermarked_tracking,
)

# Default as-of time for reports: 2025-03-06 18:00 UTC.
REPORT_TIME = 1741284000
WATCHED_ROUTES = ("X1", "A2", "B3", "C4")


def _run_tracking_stream(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> DataFrame:
    work_dir = new_work_dir(spark, "tracking")
    vehicles_path = get_input_path(data_dir, "vehicle_topic")
    updates_path = get_input_path(data_dir, "update_topic")
    wait_for(
        start_query(
            spark, vehicles_path, updates_path, work_dir, f"{work_dir}/progress"
        )
    )
    return open_table(spark, work_dir, "trip_tracking").read()


def trip_tracking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics through the ten-minute interval join into the tracking table, and return that table."""
    return _run_tracking_stream(spark, data_dir, start_trip_tracking)


def trip_tracking_watermark_stream(
    spark: SparkSession, data_dir: str, lateness: int = DEFAULT_LATENESS
) -> DataFrame:
    """Build the tracking table with a watermarked stream-stream join.

    Records may arrive up to ``lateness`` seconds late (one day by default).
    """
    return _run_tracking_stream(
        spark, data_dir, partial(start_watermarked_tracking, lateness=lateness)
    )


def trip_tracking_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tracking table from the stored flat tables in one batch, and return it."""
    return backfill_tracking(
        *read_flat_tables(spark, data_dir), new_work_dir(spark, "tracking-backfill")
    )


def untracked_positions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both flat tables, and return the unmatched positions that the tracking join drops."""
    work_dir = new_work_dir(spark, "untracked")
    job = UntrackedPositions(spark, work_dir, f"{work_dir}/progress")
    wait_for(
        job.start(
            get_input_path(data_dir, "vehicle_positions"),
            get_input_path(data_dir, "stop_updates"),
        )
    )
    return job.read()


def position_latest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to the latest prediction as of its ingest time."""
    return tracking.join_delays_as_of(*read_flat_tables(spark, data_dir))


def tracking_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tracking join's matched position count and fan-out per route."""
    return tracking.compute_match_coverage(*read_flat_tables(spark, data_dir))


def live_trip_board(
    spark: SparkSession,
    data_dir: str,
    now: int | None = REPORT_TIME,
    routes: Sequence[str] = (),
) -> DataFrame:
    """Format each tracked trip's stop, status, delay and time to stop for display, optionally filtered by route."""
    return board.format_board(
        board.trip_states(*read_flat_tables(spark, data_dir), routes), now
    )


def stored_trip_board(
    spark: SparkSession, data_dir: str, now: int | None = REPORT_TIME
) -> DataFrame:
    """Backfill the tracking summaries, and build the live board from them as a dashboard would."""
    work_dir = new_work_dir(spark, "stored-board")
    backfill_board(*read_flat_tables(spark, data_dir), work_dir)
    return build_board_page(spark, work_dir, now)["trips"]


def board_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into the served board, and return the changes made by each 30-second refresh."""
    work_dir = new_work_dir(spark, "board-refreshes")
    job = BoardRefresher(spark, f"{work_dir}/page", f"{work_dir}/progress")
    job.run(
        get_input_path(data_dir, "vehicle_topic"),
        get_input_path(data_dir, "update_topic"),
    )
    return job.read()


def board_route_filter(
    spark: SparkSession, data_dir: str, routes: Sequence[str] = WATCHED_ROUTES
) -> DataFrame:
    """Return the unformatted board for the selected routes. An empty selection means all routes."""
    states_df = board.trip_states(*read_flat_tables(spark, data_dir), routes)
    return states_df.drop("scheduled_arrival").orderBy(*board.BOARD_ORDER)


def active_trips_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips on the board per route, in descending order of count."""
    return board.trips_by_route(
        board.get_latest_matched_positions(*read_flat_tables(spark, data_dir))
    )


def board_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board's summary metrics and the options for its route filter."""
    return board.headline(
        board.get_latest_matched_positions(*read_flat_tables(spark, data_dir))
    )


def current_stop_arrival_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's latest reported stop, with its stored arrival time if available."""
    return board.get_current_stop_arrivals(*read_flat_tables(spark, data_dir))


def arrival_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the board labels for every stored prediction as of its ingest time."""
    return board.format_labels_at_ingest(read_input(spark, data_dir, "stop_updates"))
