"""Streaming aggregations of the flat tables by route and time window."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.functions.columns import has_text, with_defaults
from trackside.operators.baselines import compute_hourly_smoothed_delays
from trackside.operators.groups import last_per_key
from trackside.operators.history import select_delay_events
from trackside.schemas import (
    DOUBLE,
    FLAG,
    INSTANT,
    INT,
    LONG,
    STOP_UPDATES,
    TEXT,
    VEHICLE_POSITIONS,
    struct,
)
from trackside.session import cached
from trackside.sources.merging import MergeOnReadTable
from trackside.sources.streams import read_stream
from trackside.sources.tables import open_table
from trackside.sources.versioned import VersionedTable
from trackside.streaming.backlog import start_ordered_job
from trackside.streaming.positions import deduplicate_stream
from trackside.streaming.runner import start_job

DELAY_WINDOW = "5 minutes"
# A window raises an alert if its mean delay is above this many seconds.
ALERT_DELAY = 300
ACTIVITY_WINDOW = "10 minutes"
ACTIVITY_SLIDE = "5 minutes"

_WINDOW = struct(route_id=TEXT, window_start=INSTANT)
DELAY_WINDOWS = struct(
    _WINDOW, updates=LONG, mean_delay=DOUBLE, max_delay=INT, is_alert=FLAG
)
ACTIVE_TRIPS = struct(_WINDOW, active_trips=LONG)
SMOOTHED_DELAYS = struct(
    route_id=TEXT,
    hour_start=INSTANT,
    updates=LONG,
    closing_level=DOUBLE,
    peak_level=DOUBLE,
)
_OPEN_HOURS = struct(SMOOTHED_DELAYS, ingest_ts=INSTANT, record_id=LONG, stop_index=INT)


def _with_optional_watermark(stream: DataFrame, lateness: str | None) -> DataFrame:
    return stream if lateness is None else stream.withWatermark("ingest_ts", lateness)


def _start_merge(
    name: str,
    changes: DataFrame,
    table: MergeOnReadTable,
    progress: str,
    continuous: bool,
) -> StreamingQuery:
    """Merge each micro-batch's changes into ``table`` exactly once, without rewriting unchanged windows."""
    return start_job(
        name,
        changes,
        table.merge,
        progress,
        continuous=continuous,
        mode="update",
        state=table,
    )


def _sum_active_trips(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_WINDOW.names).agg(F.sum("active_trips").alias("active_trips"))


class DelayWindows:
    """Maintains ``route_delay_windows`` under ``target``: arrival delay statistics per route in five-minute windows."""

    def __init__(self, spark: SparkSession, target: str, progress: str):
        self._spark, self._progress = spark, progress
        keep_highest_update_count = partial(
            last_per_key, keys=_WINDOW.names, order=["updates"]
        )
        self._table = MergeOnReadTable(
            spark,
            f"{target}/route_delay_windows",
            DELAY_WINDOWS,
            keep_highest_update_count,
        )

    def start(
        self, source: str, *, continuous: bool = False, lateness: str | None = None
    ) -> StreamingQuery:
        """Stream stop updates from the ``source`` directory.

        ``lateness`` sets the watermark delay. Without it, late rows are accepted indefinitely.
        """
        delay = F.col("arrival_delay")
        updates_with_delay = read_stream(self._spark, source, STOP_UPDATES).filter(
            delay.isNotNull()
        )
        window_stats = (
            _with_optional_watermark(
                with_defaults(
                    updates_with_delay, "route_id", "ingest_ts", "arrival_delay"
                ),
                lateness,
            )
            .groupBy("route_id", F.window("ingest_ts", DELAY_WINDOW))
            .agg(
                F.count("*").alias("updates"),
                F.avg(delay).alias("mean_delay"),
                F.max(delay).alias("max_delay"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "is_alert": F.col("mean_delay") > ALERT_DELAY,
                }
            )
            .drop("window")
        )
        return _start_merge(
            "delay_windows", window_stats, self._table, self._progress, continuous
        )

    def read(self) -> DataFrame:
        """Return all windows, including those that are still open."""
        return self._table.read()


class ActiveTrips:
    """Maintains ``active_trips`` under ``target``: exact distinct trip counts per route in sliding windows."""

    def __init__(self, spark: SparkSession, target: str, progress: str):
        self._spark, self._progress = spark, progress
        self._table = MergeOnReadTable(
            spark, f"{target}/active_trips", ACTIVE_TRIPS, _sum_active_trips
        )

    def start(
        self, source: str, *, continuous: bool = False, lateness: str | None = None
    ) -> StreamingQuery:
        """Stream vehicle positions from the ``source`` directory.

        ``lateness`` sets the watermark delay. Without it, late rows are accepted indefinitely.
        """
        positions_with_trip_id = read_stream(
            self._spark, source, VEHICLE_POSITIONS
        ).filter(has_text("trip_id"))
        positions = _with_optional_watermark(
            with_defaults(positions_with_trip_id, "route_id", "trip_id", "ingest_ts"),
            lateness,
        )
        window = F.window("ingest_ts", ACTIVITY_WINDOW, ACTIVITY_SLIDE)
        trip_count_increments = deduplicate_stream(
            positions, ["route_id", window, "trip_id"]
        ).select(
            "route_id",
            F.col("window.start").alias("window_start"),
            F.lit(1).alias("active_trips"),
        )
        return _start_merge(
            "active_trips",
            trip_count_increments,
            self._table,
            self._progress,
            continuous,
        )

    def read(self) -> DataFrame:
        """Return all windows, including those that are still open."""
        return self._table.read()


class SmoothedDelays:
    """Tracks each route's exponentially smoothed delay and appends completed hours to ``smoothed_delays``."""

    def __init__(self, spark: SparkSession, target: str, progress: str):
        self._spark, self._progress = spark, progress
        self._finished = open_table(spark, target, "smoothed_delays", SMOOTHED_DELAYS)
        self._open = VersionedTable(spark, f"{progress}/open_hours", _OPEN_HOURS)

    def start(self, source: str, *, continuous: bool = False) -> StreamingQuery:
        """Stream stop updates from the ``source`` directory."""
        stop_updates = read_stream(
            self._spark, source, STOP_UPDATES, whole_backlog=True
        )
        delay_events = select_delay_events(
            stop_updates.filter(F.col("arrival_delay").isNotNull())
        )
        self._finished.create()
        return start_ordered_job(
            "smoothed",
            delay_events,
            self._handle,
            self._progress,
            self._open,
            continuous=continuous,
        )

    def read(self) -> DataFrame:
        """Return all hourly results, including each route's open hour."""
        return self._finished.read().union(
            self._open.read().select(*SMOOTHED_DELAYS.names)
        )

    def _handle(self, batch: DataFrame, load_id: str) -> None:
        previous_state = self._open.read()
        hourly_delays = compute_hourly_smoothed_delays(
            batch.join(previous_state, ["record_id", "stop_index"], "anti"),
            previous_state,
        )
        is_open = F.col("hour_start") == F.max("hour_start").over(
            Window.partitionBy("route_id")
        )
        with cached(hourly_delays.withColumn("is_open", is_open)) as flagged_hours:
            self._finished.append(flagged_hours.filter(~F.col("is_open")), load_id)
            self._open.write(flagged_hours.filter("is_open"), load_id)
