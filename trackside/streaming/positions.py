"""Streaming jobs over flattened vehicle positions. Each takes a directory of Parquet files as its ``source``.

Jobs that depend on arrival order sort their backlog. Duplicate rows are then adjacent, so tracking the last record
is enough to deduplicate them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trackside.functions.columns import has_text, with_defaults
from trackside.functions.times import seconds, parse_service_date
from trackside.operators.board import EVENT_TIME_ORDER
from trackside.operators.groups import last_per_key
from trackside.operators.movements import (
    SESSION_GAP_SECONDS,
    STREAM_ORDER,
    sessionize_stops,
    sessions,
    transitions,
    with_lateness,
)
from trackside.operators.tracking import POSITION_DETAIL_COLUMNS
from trackside.schemas import (
    INSTANT,
    INT,
    LONG,
    RECORD_ORDER,
    RUN_KEY,
    TEXT,
    VEHICLE_POSITIONS,
    struct,
    select_fields,
)
from trackside.session import cached
from trackside.sources.merging import MergeOnReadTable
from trackside.sources.streams import read_stream
from trackside.sources.tables import open_table
from trackside.sources.versioned import VersionedTable
from trackside.streaming.backlog import start_ordered_job
from trackside.streaming.runner import start_job

# Deduplication key: positions that match on all of these columns are the same report, even if it is republished.
REPORT_KEY = ("id", *RUN_KEY, "stop_id", "current_status", "event_timestamp")
DISTINCT_REPORTS = struct(
    select_fields(
        VEHICLE_POSITIONS,
        "record_id",
        "ingest_ts",
        "id",
        "trip_id",
        "route_id",
        "start_date",
    ),
    select_fields(VEHICLE_POSITIONS, "stop_id", "current_status", "event_timestamp"),
)

TRIP_STATES = select_fields(
    VEHICLE_POSITIONS, "trip_id", *RECORD_ORDER, "stop_id", *POSITION_DETAIL_COLUMNS
)

_LATEST_TRANSITIONS = select_fields(
    VEHICLE_POSITIONS, "record_id", *RUN_KEY, "ingest_ts", "stop_id", "current_status"
)
TRANSITIONS = struct(
    _LATEST_TRANSITIONS,
    previous_stop_id=TEXT,
    previous_status=INT,
    previous_since=INSTANT,
)

_RUN_HIGH_WATER_MARKS = struct(
    select_fields(VEHICLE_POSITIONS, *RUN_KEY, *RECORD_ORDER), measured=LONG
)
LATE_POSITIONS = struct(VEHICLE_POSITIONS, seconds_behind=LONG)

_SESSION_REPORTS = select_fields(VEHICLE_POSITIONS, "trip_id", "stop_id", *RECORD_ORDER)
_OPEN_SESSION_STOPS = struct(_SESSION_REPORTS, first_ts=INSTANT, positions=LONG)
SESSIONS = struct(
    trip_id=TEXT, first_ts=INSTANT, last_ts=INSTANT, positions=LONG, stops=LONG
)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[Column | str], *aggregations: Column
) -> DataFrame:
    """Emit each key once, in its first micro-batch, with ``aggregations`` over that batch. Use with update mode.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle and lets the caller choose which row to keep.
    """
    is_first_batch = F.min("_batch_time") == F.max("_batch_time")
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(*keys)
    return (
        grouped.agg(is_first_batch.alias("_is_first"), *aggregations)
        .filter("_is_first")
        .drop("_is_first")
    )


def _drop_boundary_duplicates(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Drop duplicates of the previous batch's last record."""
    last_record = state_df.orderBy(*map(F.desc, RECORD_ORDER)).limit(1)
    return batch_df.join(F.broadcast(last_record), "record_id", "anti")


def _open_run_state_table(
    spark: SparkSession, progress: str, schema: StructType
) -> VersionedTable:
    return VersionedTable(
        spark, f"{progress}/runs", schema, day=parse_service_date(F.col("start_date"))
    )


def start_report_dedup(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Append the first occurrence of each report to ``distinct_reports``. The deduplication state never expires."""
    table = open_table(spark, target, "distinct_reports", DISTINCT_REPORTS)
    table.create()
    first_record = F.min(F.struct(*RECORD_ORDER, "route_id")).alias("first")
    backlog = read_stream(spark, source, VEHICLE_POSITIONS, whole_backlog=True)
    reports = deduplicate_stream(backlog, REPORT_KEY, first_record).select(
        *REPORT_KEY, "first.*"
    )
    return start_job(
        "report_dedup",
        reports,
        table.append,
        progress,
        continuous=continuous,
        mode="update",
    )


def open_trip_state_table(spark: SparkSession, target: str) -> MergeOnReadTable:
    """Open the ``trip_states`` table under ``target``, which holds the latest position of each trip."""
    get_latest_per_trip = partial(
        last_per_key, keys=["trip_id"], order=EVENT_TIME_ORDER
    )
    return MergeOnReadTable(
        spark, f"{target}/trip_states", TRIP_STATES, get_latest_per_trip
    )


def start_trip_state_upsert(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Upsert positions into ``trip_states``. The upsert is idempotent and independent of row order."""
    table = open_trip_state_table(spark, target)

    def upsert(batch_df: DataFrame, load_id: str) -> None:
        table.merge(batch_df)

    positions = with_defaults(
        read_stream(spark, source, VEHICLE_POSITIONS), *TRIP_STATES.names
    )
    return start_job(
        "trip_state_upsert", positions, upsert, progress, continuous=continuous
    )


def start_transitions(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Append to ``vehicle_transitions`` whenever a run's stop or status changes."""
    table = open_table(spark, target, "vehicle_transitions", TRANSITIONS)
    table.create()
    state_table = _open_run_state_table(spark, progress, _LATEST_TRANSITIONS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(transitions(batch_df, state_table.read(near=batch_df))) as changes:
            table.append(changes.filter(F.col("is_new") == 1), load_id)
            state_table.write(
                last_per_key(
                    changes.select("is_new", *_LATEST_TRANSITIONS.names),
                    RUN_KEY,
                    STREAM_ORDER,
                ),
                load_id,
            )

    run_positions = read_stream(
        spark, source, VEHICLE_POSITIONS, whole_backlog=True
    ).filter(has_text(*RUN_KEY))
    reports = with_defaults(run_positions, *_LATEST_TRANSITIONS.names)
    return start_ordered_job(
        "transitions",
        reports,
        process_batch,
        progress,
        state_table,
        continuous=continuous,
    )


def start_late_position_routing(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Split the deduplicated positions into ``late_positions`` and ``timely_positions``.

    A position is late if one with a later event time has already arrived for the same run.
    """
    late_table = open_table(spark, target, "late_positions", LATE_POSITIONS)
    timely_table = open_table(spark, target, "timely_positions", VEHICLE_POSITIONS)
    late_table.create()
    timely_table.create()
    state_table = _open_run_state_table(spark, progress, _RUN_HIGH_WATER_MARKS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        state_df = state_table.read(near=batch_df)
        is_late = F.col("seconds_behind").isNotNull()
        with cached(
            with_lateness(_drop_boundary_duplicates(batch_df, state_df), state_df)
        ) as lateness_df:
            late_table.append(lateness_df.filter(is_late), load_id)
            timely_table.append(
                lateness_df.filter(~is_late & (F.col("is_new") == 1)), load_id
            )
            event_times = lateness_df.select("is_new", *_RUN_HIGH_WATER_MARKS.names)
            state_table.write(
                last_per_key(
                    event_times, RUN_KEY, STREAM_ORDER, measured=F.max("measured")
                ),
                load_id,
            )

    positions = read_stream(spark, source, VEHICLE_POSITIONS, whole_backlog=True)
    return start_ordered_job(
        "late_diversion",
        positions,
        process_batch,
        progress,
        state_table,
        continuous=continuous,
    )


class TripSessionizer:
    """Groups each trip's reports into sessions and appends closed sessions to ``trip_sessions``.

    A session is closed and evicted from state once the stream has advanced more than ten minutes past its last report.
    """

    def __init__(self, spark: SparkSession, target: str, progress: str):
        self._spark, self._progress = spark, progress
        self._finished = open_table(spark, target, "trip_sessions", SESSIONS)
        self._open = VersionedTable(
            spark, f"{progress}/open_sessions", _OPEN_SESSION_STOPS
        )

    def start(self, source: str, *, continuous: bool = False) -> StreamingQuery:
        """Start the streaming query on a directory of positions."""
        reports = read_stream(
            self._spark, source, _SESSION_REPORTS, whole_backlog=True
        ).filter(has_text("trip_id"))
        self._finished.create()
        return start_ordered_job(
            "sessions",
            reports,
            self._handle,
            self._progress,
            self._open,
            continuous=continuous,
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        open_stops = self._open.read().withColumns(
            {"stretch": F.lit(1), "last": F.struct(*RECORD_ORDER)}
        )
        return self._finished.read().union(sessions(open_stops).select(*SESSIONS.names))

    def _handle(self, batch_df: DataFrame, load_id: str) -> None:
        state_df = self._open.read()
        with cached(
            sessionize_stops(_drop_boundary_duplicates(batch_df, state_df), state_df)
        ) as stops:
            max_ingest_ts = F.timestamp_micros(
                F.lit(stops.agg(F.max(F.unix_micros("last.ingest_ts"))).first()[0] or 0)
            )
            sessions_df = sessions(stops)
            is_closed = F.col("last_ts") + seconds(SESSION_GAP_SECONDS) < max_ingest_ts
            self._finished.append(sessions_df.filter(is_closed), load_id)
            open_sessions = sessions_df.filter(~is_closed).select(
                "trip_id", "stretch", "last.*"
            )
            self._open.write(stops.join(open_sessions, ["trip_id", "stretch"]), load_id)
