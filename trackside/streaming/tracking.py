"""Streaming trip tracking: joins positions to stop updates and finds unmatched positions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.functions.columns import with_defaults
from trackside.functions.times import DAY, seconds
from trackside.jobs.merges import board_summaries
from trackside.operators.board import to_trip_pairs, greatest_matches, summarize_stops
from trackside.operators.entities import get_rejected_records, stop_rows, vehicle_rows
from trackside.operators.groups import fold_copies, explode_copies
from trackside.operators.tracking import (
    MATCH_KEY,
    MATCH_WINDOW_SECONDS,
    filter_by_match,
    find_matching_pairs,
    track_trips,
    to_tracking_rows,
    compute_match_intervals,
)
from trackside.schemas import (
    INSTANT,
    LONG,
    STOP_UPDATES,
    UPDATE_TOPIC,
    VEHICLE_POSITIONS,
    VEHICLE_TOPIC,
    struct,
    select_fields,
)
from trackside.session import cached, run_concurrently
from trackside.sources.streams import read_stream
from trackside.sources.tables import is_database, open_table
from trackside.sources.versioned import VersionedTable
from trackside.streaming.backlog import start_ordered_job
from trackside.streaming.ingest import JobOutput, read_decoded_stream
from trackside.streaming.runner import start_job
from trackside.streaming.seen import (
    SeenRowStore,
    get_daily_time_ranges,
    split_positions_and_updates,
)

# Default watermark delay of the stream-stream join: how many seconds out of order a record may arrive.
DEFAULT_LATENESS = DAY

UNTRACKED = select_fields(
    VEHICLE_POSITIONS, "record_id", "ingest_ts", "trip_id", "route_id", "stop_id"
)

# Pending positions and match intervals share one table so that a single write replaces both.
_POSITIONS_AND_INTERVALS = struct(UNTRACKED, period=LONG, opens=INSTANT, closes=INSTANT)


def _read_decoded_topics(
    spark: SparkSession, vehicles: str, updates: str, **options: bool
) -> tuple[DataFrame, DataFrame]:
    vehicle_records = read_decoded_stream(spark, vehicles, VEHICLE_TOPIC, **options)
    return vehicle_records, read_decoded_stream(spark, updates, UPDATE_TOPIC, **options)


def _max_ingest_timestamps(df: DataFrame, is_position: Column) -> list[Column]:
    """Return the maximum ``ingest_ts`` of the positions and of the updates in ``df``, or null for an empty side."""
    aggregations = (
        F.max(F.when(condition, F.unix_micros("ingest_ts")))
        for condition in (is_position, ~is_position)
    )
    return [
        F.timestamp_micros(F.lit(micros).cast("long"))
        for micros in df.agg(*aggregations).first()
    ]


def _is_past_deadline(deadline: Column, watermark: Column) -> Column:
    return F.coalesce(deadline < watermark, F.lit(False))


def _join_new_pairs(
    positions: DataFrame, stop_updates: DataFrame, seen_df: DataFrame | None
) -> list[DataFrame]:
    """Return the matching pairs in which at least one row is new (not in ``seen_df``), as one DataFrame per join."""
    if seen_df is None:
        return [find_matching_pairs(positions, stop_updates)]
    seen_positions, seen_updates = split_positions_and_updates(seen_df)
    all_updates = stop_updates.unionByName(seen_updates, allowMissingColumns=True)
    return [
        find_matching_pairs(positions, all_updates),
        find_matching_pairs(seen_positions, stop_updates),
    ]


def start_trip_tracking(
    spark: SparkSession,
    vehicles: str,
    updates: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
    lateness: int | None = None,
) -> StreamingQuery:
    """Append every matching pair from the two topics to ``trip_tracking`` under ``target`` and update its board.

    Each micro-batch is joined with itself and with previously seen rows within its match window, so a pair is emitted
    exactly once: when its second row arrives, however late. Rows outside the window incur only storage cost.

    ``lateness`` is the maximum number of seconds by which records are expected to be out of order. If it is given, day
    partitions that can no longer match are evicted, and records that exceed the bound trigger a warning.
    """
    output = JobOutput(spark, target, "trip_tracking")
    seen_store = SeenRowStore(spark, f"{progress}/seen")

    def update_board(pair_dfs: list[DataFrame], stop_updates: DataFrame) -> None:
        if not is_database(target):
            # Aggregate before the union, which would lose the joins' sort order and force a re-sort of every pair.
            top_matches = reduce(DataFrame.union, map(greatest_matches, pair_dfs))
            board_summaries(spark, target).merge(
                summarize_stops(to_trip_pairs(top_matches), stop_updates)
            )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            # Materialize the cache in one scan. A query with multiple scans would start decoding the records in each.
            output.quarantine(batch_df, load_id)
            positions = vehicle_rows(batch_df)
            stop_updates = stop_rows(batch_df)
            combined_df = positions.unionByName(stop_updates, allowMissingColumns=True)
            time_ranges = get_daily_time_ranges(combined_df)
            if lateness is not None:
                seen_store.forget(time_ranges, load_id, lateness)
            pair_dfs = _join_new_pairs(
                positions,
                stop_updates,
                (
                    None
                    if seen_store.is_empty()
                    else seen_store.near(time_ranges, load_id)
                ),
            )
            # The pairs can far outnumber the input rows, so both consumers recompute them instead of caching them.
            run_concurrently(
                spark,
                lambda: output.table.append(
                    to_tracking_rows(reduce(DataFrame.union, pair_dfs)), load_id
                ),
                lambda: update_board(pair_dfs, stop_updates),
                lambda: seen_store.add(combined_df, time_ranges, load_id),
            )

    # The lateness bound is only guaranteed to hold if the backlog is read in a single micro-batch.
    vehicle_records, update_records = _read_decoded_topics(
        spark, vehicles, updates, whole_backlog=lateness is not None
    )
    records = vehicle_records.unionByName(update_records, allowMissingColumns=True)
    return start_job(
        "trip_tracking", records, process_batch, progress, continuous=continuous
    )


def start_watermarked_tracking(
    spark: SparkSession,
    vehicles: str,
    updates: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
    lateness: int = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Like ``start_trip_tracking``, but uses a stream-stream join that buffers rows in Spark's state store.

    A batch reads only the rows it matches. The trade-off is a much higher cost per row, and a record that arrives more
    than ``lateness`` seconds behind those already processed is dropped and counted in ``numRowsDroppedByWatermark``.
    """
    vehicle_records, update_records = _read_decoded_topics(
        spark, vehicles, updates, whole_backlog=True
    )
    pairs = track_trips(
        vehicle_rows(vehicle_records).withWatermark("ingest_ts", f"{lateness} seconds"),
        stop_rows(update_records).withWatermark("ingest_ts", f"{lateness} seconds"),
    )
    rejected_records = get_rejected_records(vehicle_records).union(
        get_rejected_records(update_records)
    )
    output = JobOutput(spark, target, "trip_tracking")

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            output.append(batch_df.filter(F.col("reason").isNull()), batch_df, load_id)

    combined_df = pairs.unionByName(rejected_records, allowMissingColumns=True)
    return start_job(
        "watermarked_tracking",
        combined_df,
        write_batch,
        progress,
        continuous=continuous,
    )


class UntrackedPositions:
    """Finds positions with no matching stop update, using a streaming anti join of the two tables.

    An unmatched position stays pending until the update stream has advanced ten minutes past it, and is then appended
    to ``untracked_positions`` under ``target``. For updates, only their match intervals are kept in state, until the
    position stream has advanced past them.
    """

    def __init__(self, spark: SparkSession, target: str, progress: str):
        self._spark, self._progress = spark, progress
        self._settled = open_table(spark, target, "untracked_positions", UNTRACKED)
        self._carried = VersionedTable(
            spark, f"{progress}/carried", _POSITIONS_AND_INTERVALS
        )

    def start(
        self, positions: str, updates: str, *, continuous: bool = False
    ) -> StreamingQuery:
        """Start the streaming query on the ``positions`` and ``updates`` directories."""
        positions_df = read_stream(
            self._spark, positions, UNTRACKED, whole_backlog=True
        )
        updates_df = read_stream(self._spark, updates, STOP_UPDATES, whole_backlog=True)
        positions_df = with_defaults(positions_df, *UNTRACKED.names).withColumn(
            "topic", F.lit(VEHICLE_TOPIC)
        )
        updates_df = updates_df.select(
            *MATCH_KEY, "ingest_ts", F.lit(UPDATE_TOPIC).alias("topic")
        )
        combined_df = positions_df.unionByName(updates_df, allowMissingColumns=True)
        self._settled.create()
        return start_ordered_job(
            "untracked",
            combined_df,
            self._handle,
            self._progress,
            self._carried,
            continuous=continuous,
        )

    def read(self) -> DataFrame:
        """Return all unmatched positions so far, including pending ones that may still find a match."""
        pending_df = self._carried.read().filter(F.col("record_id").isNotNull())
        return self._settled.read().union(pending_df.select(*UNTRACKED.names))

    def _handle(self, batch_df: DataFrame, load_id: str) -> None:
        is_position = F.col("record_id").isNotNull()
        state_df = self._carried.read()
        position_watermark, update_watermark = _max_ingest_timestamps(
            batch_df, is_position
        )
        positions = (
            batch_df.filter(is_position)
            .drop("topic")
            .union(state_df.filter(is_position).select(*UNTRACKED.names))
        )
        new_intervals = compute_match_intervals(batch_df.filter(~is_position))
        intervals = new_intervals.union(
            state_df.filter(~is_position).select(*new_intervals.columns)
        )
        is_expired = _is_past_deadline(
            F.col("ingest_ts") + seconds(MATCH_WINDOW_SECONDS), update_watermark
        )
        open_intervals = intervals.filter(
            ~_is_past_deadline(F.col("closes"), position_watermark)
        )
        with cached(
            explode_copies(
                filter_by_match(fold_copies(positions), intervals, matched=False)
            )
        ) as unmatched_df:
            self._settled.append(unmatched_df.filter(is_expired), load_id)
            self._carried.write(
                unmatched_df.filter(~is_expired).unionByName(
                    open_intervals, allowMissingColumns=True
                ),
                load_id,
            )
