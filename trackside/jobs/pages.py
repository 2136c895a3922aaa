"""The two dashboard pages, built from the tables in ``target``. A page maps section names to DataFrames."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from trackside.functions.labels import HEADINGS
from trackside.jobs.merges import board_summaries
from trackside.operators import anomaly_page, board
from trackside.session import materialize, run_concurrently
from trackside.sources.tables import ParquetTable, is_database, open_table

Page = dict[str, DataFrame]

_log = logging.getLogger(__name__)


def _read_trip_states(spark: SparkSession, target: str) -> DataFrame:
    tracking = open_table(spark, target, "trip_tracking")
    stops = open_table(spark, target, "processed_stop_updates")
    if is_database(target):
        return board.trip_states_from_tables(
            tracking.read(split_by="event_timestamp"),
            stops.read(split_by="arrival_time"),
        )
    if (summaries := board_summaries(spark, target)).exists():
        return board.trip_states_from_summaries(summaries.read())
    return board.trip_states_from_tables(tracking.read(), stops.read())


def build_board_sections(
    states_df: DataFrame, now: int | None = None, routes: Sequence[str] = ()
) -> Page:
    """Build the board sections from unformatted trip states, filtered to ``routes``, as of ``now`` (Unix seconds)."""
    states_df = materialize(states_df)
    filtered_df = board.filter_by_routes(states_df, routes)
    return {
        "route_choices": states_df.select("route_id").distinct().orderBy("route_id"),
        "headline": board.headline(filtered_df),
        "trips_by_route": board.trips_by_route(filtered_df),
        "trips": board.format_board(filtered_df, now),
    }


def build_board_page(
    spark: SparkSession, target: str, now: int | None = None, routes: Sequence[str] = ()
) -> Page:
    """Build the live board page as of ``now``, which defaults to the current time.

    Reads the file-based summary table maintained by tracking if it exists, and otherwise scans the output tables.
    """
    return build_board_sections(_read_trip_states(spark, target), now, routes)


def read_anomaly_scores(spark: SparkSession, target: str) -> DataFrame:
    """Read the anomaly table in ``target``. Database reads are range-partitioned by delay over parallel connections."""
    table = open_table(spark, target, "trip_delay_anomalies")
    return table.read(split_by="arrival_delay") if is_database(target) else table.read()


def build_anomalies_page(scores_df: DataFrame) -> Page:
    """Build all sections of the anomaly page from a single scan of ``scores_df``."""
    top_residuals_df = materialize(anomaly_page.get_top_residuals(scores_df))
    return {
        "headline": anomaly_page.headline(top_residuals_df),
        "ranking": anomaly_page.ranking(top_residuals_df),
        "flagged_by_route": anomaly_page.flagged_by_route(top_residuals_df),
        "flagged_events": anomaly_page.flagged_events(top_residuals_df),
        "scored_events": anomaly_page.scored_events(top_residuals_df),
    }


def export_page(parts: Page, folder: str) -> None:
    """Write each section to a table in ``folder`` with display headings, atomically replacing its previous version."""
    spark = next(iter(parts.values())).sparkSession

    def export_section(name: str) -> None:
        display_df = parts[name].withColumnsRenamed(HEADINGS)
        ParquetTable(spark, f"{folder}/{name}", display_df.schema).replace(
            display_df, "latest"
        )

    run_concurrently(spark, *(partial(export_section, name) for name in parts))


def refresh_periodically(
    refresh: Callable[[], None],
    interval: float,
    wait: Callable[[float], object] = time.sleep,
) -> None:
    """Call ``refresh`` every ``interval`` seconds until ``wait``, given the time remaining, returns a truthy value.

    Failed refreshes are logged and do not stop the loop.
    """
    while True:
        start_time = time.monotonic()
        try:
            refresh()
        except (OSError, Py4JJavaError, PySparkException):
            _log.exception("the page could not be refreshed")
        if wait(interval - (time.monotonic() - start_time) % interval):
            return
