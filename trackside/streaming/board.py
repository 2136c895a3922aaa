"""Serve the board directly from the vehicle and update topics, with a change log for each refresh."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.jobs.merges import board_summaries
from trackside.jobs.pages import build_board_sections, export_page, refresh_periodically
from trackside.operators import board
from trackside.operators.entities import decode_records, stop_rows, vehicle_rows
from trackside.operators.refreshes import (
    REFRESH_SECONDS,
    find_latest_pair_candidates,
    next_refresh_second,
    get_pairs_per_refresh,
    build_trip_timeline,
)
from trackside.operators.tracking import DELAY_COLUMNS, MATCH_KEY, MATCH_WINDOW_SECONDS
from trackside.schemas import (
    FLAG,
    INSTANT,
    LONG,
    TRIP_TRACKING,
    UPDATE_TOPIC,
    VEHICLE_TOPIC,
    struct,
    select_fields,
)
from trackside.session import cached, materialize
from trackside.sources.topics import open_topic
from trackside.sources.versioned import VersionedTable
from trackside.streaming.backlog import start_ordered_job
from trackside.streaming.ingest import JobOutput
from trackside.streaming.runner import wait_for
from trackside.streaming.seen import POSITIONS_AND_UPDATES, split_positions_and_updates

BOARD_CHANGES = struct(
    struct(refresh_ts=INSTANT),
    select_fields(
        TRIP_TRACKING,
        "trip_id",
        "route_id",
        "current_stop_id",
        "current_status",
        *DELAY_COLUMNS,
        "event_timestamp",
    ),
    scheduled_arrival=LONG,
)

# Buffered rows still within the match window (``refresh`` is null) and the open refresh's pairs (``refresh`` is set).
_BOARD_STATE = struct(
    POSITIONS_AND_UPDATES,
    select_fields(board.STOP_SUMMARY_SCHEMA, "pair"),
    refresh=LONG,
    changed=FLAG,
)


def _get_refresh_bounds(buffered_rows: DataFrame, new_rows: DataFrame) -> Row:
    """Return the latest refresh before and after adding ``new_rows``. Each is null if there are no rows."""
    refresh = next_refresh_second(F.col("ingest_ts"))
    buffered_refreshes = buffered_rows.select(
        refresh.alias("before"), refresh.alias("now")
    )
    return (
        buffered_refreshes.union(new_rows.select(F.lit(None), refresh))
        .agg(F.max("before"), F.max("now"))
        .first()
    )


class BoardRefresher:
    """Writes the board's sections to the ``page`` folder and appends its changes to ``board_changes`` there.

    A refresh occurs at every multiple of 30 Unix seconds and covers the records published up to that time. Once a
    later record arrives, the refresh is closed and its changes are appended.
    """

    def __init__(self, spark: SparkSession, page: str, progress: str):
        self._spark = spark
        self._page = page
        self._progress = progress
        self._output = JobOutput(spark, page, "board_changes", BOARD_CHANGES)
        self._summaries = board_summaries(spark, progress)
        self._carried = VersionedTable(spark, f"{progress}/carried", _BOARD_STATE)

    def start(
        self, vehicle_source: str, update_source: str, *, continuous: bool = False
    ) -> StreamingQuery:
        """Start consuming both topics, without serving the page."""
        vehicle_stream, update_stream = (
            open_topic(self._spark, source)
            .stream(whole_backlog=True)
            .withColumn("topic", F.lit(topic))
            for source, topic in (
                (vehicle_source, VEHICLE_TOPIC),
                (update_source, UPDATE_TOPIC),
            )
        )
        records = vehicle_stream.union(update_stream)
        return start_ordered_job(
            "board",
            records,
            self._handle,
            self._progress,
            self._carried,
            continuous=continuous,
        )

    def run(
        self,
        vehicle_source: str,
        update_source: str,
        routes: Sequence[str] = (),
        *,
        continuous: bool = False,
    ) -> None:
        """Consume both topics and serve the selected ``routes`` on completion, and every 30 seconds if ``continuous``."""
        query = self.start(vehicle_source, update_source, continuous=continuous)
        try:
            if continuous:
                refresh_periodically(
                    lambda: self.serve(routes),
                    REFRESH_SECONDS,
                    lambda timeout: query.awaitTermination(math.ceil(timeout)),
                )
            wait_for(query)
        finally:
            query.stop()
        self.serve(routes)

    def serve(self, routes: Sequence[str] = (), now: int | None = None) -> None:
        """Overwrite the page with the latest board, rendered as of Unix second ``now`` (default: the current time)."""
        latest_pairs = self._open().select("trip_id", "pair.position.stop_id", "pair")
        summaries = self._summaries.preview(latest_pairs)
        export_page(
            build_board_sections(
                board.trip_states_from_summaries(summaries), now, routes
            ),
            self._page,
        )

    def read(self) -> DataFrame:
        """Return all changes so far, including those of the open refresh."""
        return self._output.table.read().union(
            self._changes(self._open(), self._summaries.read())
        )

    def _open(self) -> DataFrame:
        return self._carried.read().filter(F.col("refresh").isNotNull())

    @staticmethod
    def _changes(refresh_pairs: DataFrame, summaries: DataFrame) -> DataFrame:
        changed_pairs = refresh_pairs.filter("changed").withColumn(
            "stop_id", F.col("pair.position.stop_id")
        )
        return changed_pairs.join(summaries.drop("pair"), list(MATCH_KEY)).select(
            F.timestamp_seconds("refresh").alias("refresh_ts"),
            "trip_id",
            *board.display_columns(F.col("pair")),
            F.col("first.arrival_time").alias("scheduled_arrival"),
        )

    def _handle(self, records: DataFrame, load_id: str) -> None:
        with cached(decode_records(records)) as batch:
            # Populate the cache with a single scan first. A query with several scans would start decoding in each.
            self._output.quarantine(batch, load_id)
            stops = stop_rows(batch)
            refresh = next_refresh_second(F.col("ingest_ts"))
            buffered_rows = (
                self._carried.read()
                .filter(F.col("refresh").isNull())
                .select(*POSITIONS_AND_UPDATES.names)
            )
            new_rows = vehicle_rows(batch).unionByName(stops, allowMissingColumns=True)
            all_rows = buffered_rows.union(new_rows.select(*buffered_rows.columns))
            previous_refresh, open_refresh = _get_refresh_bounds(
                buffered_rows, new_rows
            )

            positions, updates = split_positions_and_updates(all_rows)
            timeline = build_trip_timeline(positions, updates)
            stored_summaries = materialize(
                self._summaries.read(near=all_rows.select("trip_id").distinct())
            )
            refresh_pairs = materialize(
                get_pairs_per_refresh(
                    find_latest_pair_candidates(positions, updates, timeline),
                    stored_summaries,
                    previous_refresh,
                    timeline,
                )
            )
            closed_pairs = refresh_pairs.filter(F.col("refresh") < F.lit(open_refresh))
            with cached(
                board.merge_summaries(board.summarize_stops(closed_pairs, stops))
            ) as new_summaries:
                self._output.table.append(
                    self._changes(
                        closed_pairs,
                        board.merge_summaries(
                            stored_summaries.unionByName(new_summaries)
                        ),
                    ),
                    load_id,
                )
                self._summaries.merge(new_summaries)

            open_pairs = refresh_pairs.filter(F.col("refresh") == F.lit(open_refresh))
            rows_in_window = all_rows.filter(
                refresh + MATCH_WINDOW_SECONDS >= F.lit(open_refresh)
            )
            self._carried.write(
                rows_in_window.unionByName(open_pairs, allowMissingColumns=True).hint(
                    "rebalance"
                ),
                load_id,
            )
