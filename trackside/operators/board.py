"""Queries for the live board: the current state of each tracked trip, display formatting and summary metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.columns import with_defaults
from trackside.functions.labels import delay_label, status_label, time_to_stop_label
from trackside.functions.times import seconds
from trackside.operators.groups import last_per_key, salted_join
from trackside.operators.tracking import (
    DELAY_COLUMNS,
    MATCH_KEY,
    MATCH_WINDOW_SECONDS,
    filter_by_match,
    compute_match_intervals,
)
from trackside.schemas import (
    RECORD_ORDER,
    STOP_ORDER,
    STOP_UPDATES,
    VEHICLE_POSITIONS,
    struct,
    select_fields,
)

# A trip's latest position is determined by event time, with ties broken by ingestion order.
EVENT_TIME_ORDER = ("event_timestamp", *RECORD_ORDER)
BOARD_ORDER = ("route_id", "trip_id")

# The two sides of a matched pair. Field order matters: the board shows each trip's maximum pair by struct comparison.
BOARD_POSITION_SCHEMA = select_fields(
    VEHICLE_POSITIONS, *EVENT_TIME_ORDER, "route_id", "stop_id", "current_status"
)
BOARD_UPDATE_SCHEMA = select_fields(STOP_UPDATES, *STOP_ORDER, *DELAY_COLUMNS)
# The state the board needs per trip and stop: the latest matched pair, if any, and the first prediction.
STOP_SUMMARY_SCHEMA = struct(
    select_fields(STOP_UPDATES, *MATCH_KEY),
    pair=struct(position=BOARD_POSITION_SCHEMA, update=BOARD_UPDATE_SCHEMA),
    first=select_fields(STOP_UPDATES, *STOP_ORDER, "arrival_time"),
)

_POSITION_COLUMNS = (*MATCH_KEY, *EVENT_TIME_ORDER, "route_id", "current_status")
_STATE_COLUMNS = (
    *BOARD_ORDER,
    "current_stop_id",
    "current_status",
    *DELAY_COLUMNS,
    "event_timestamp",
    "scheduled_arrival",
)


def get_latest_matched_positions(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each trip's latest position among those that match a stop update."""
    matched = filter_by_match(
        with_defaults(positions, *_POSITION_COLUMNS).distinct(),
        compute_match_intervals(updates),
        matched=True,
    )
    return last_per_key(matched, ["trip_id"], EVENT_TIME_ORDER)


def filter_by_routes(board: DataFrame, routes: Sequence[str]) -> DataFrame:
    """Filter to the given routes, or return all rows if ``routes`` is empty."""
    return board.filter(F.col("route_id").isin(*routes)) if routes else board


def display_columns(pair: Column) -> list[Column]:
    """Extract the board's display columns from a matched pair."""
    position = pair["position"]
    return [
        position["route_id"].alias("route_id"),
        position["stop_id"].alias("current_stop_id"),
        position["current_status"].alias("current_status"),
        *(pair["update"][name].alias(name) for name in DELAY_COLUMNS),
        position["event_timestamp"].alias("event_timestamp"),
    ]


def _to_trip_states(summaries: DataFrame) -> DataFrame:
    arrival = F.col("first.arrival_time").alias("scheduled_arrival")
    return summaries.select("trip_id", *display_columns(F.col("pair")), arrival).select(
        *_STATE_COLUMNS
    )


def _first_prediction() -> Column:
    return F.struct(*STOP_ORDER, "arrival_time").alias("first")


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate ``STOP_SUMMARY_SCHEMA`` rows to one per trip and stop. Row order and duplicates have no effect."""
    return summaries.groupBy(*MATCH_KEY).agg(
        F.max("pair").alias("pair"), F.min("first").alias("first")
    )


def summarize_stops(pairs: DataFrame, updates: DataFrame) -> DataFrame:
    """Build unmerged ``STOP_SUMMARY_SCHEMA`` rows from ``(trip_id, pair)`` rows and stop updates."""
    stops = with_defaults(updates, *MATCH_KEY, *STOP_ORDER, "arrival_time")
    predictions = stops.select(*MATCH_KEY, _first_prediction())
    return pairs.select("trip_id", "pair.position.stop_id", "pair").unionByName(
        predictions, allowMissingColumns=True
    )


def greatest_matches(matches: DataFrame) -> DataFrame:
    """Keep the latest ``find_matching_pairs`` row per trip and stop. The upstream join has already sorted the rows."""
    return last_per_key(
        matches.select(*_POSITION_COLUMNS, "update"), MATCH_KEY, EVENT_TIME_ORDER
    )


def to_trip_pairs(matches: DataFrame) -> DataFrame:
    """Convert the output of ``find_matching_pairs`` to ``(trip_id, pair)`` rows."""
    position = F.struct(*BOARD_POSITION_SCHEMA.names).alias("position")
    return matches.select("trip_id", F.struct(position, "update").alias("pair"))


def summarize_current_stops(
    positions: DataFrame, updates: DataFrame, routes: Sequence[str] = ()
) -> DataFrame:
    """Build a ``STOP_SUMMARY_SCHEMA`` row for each tracked trip's current stop without computing the other pairs."""
    latest = filter_by_routes(get_latest_matched_positions(positions, updates), routes)
    current_stop_updates = salted_join(
        with_defaults(updates, *MATCH_KEY, *STOP_ORDER, *DELAY_COLUMNS, "arrival_time"),
        latest.select(
            *MATCH_KEY, F.struct(*BOARD_POSITION_SCHEMA.names).alias("position")
        ),
        MATCH_KEY,
        # Salt by input partition ID too, so duplicate rows are also distributed. The ID is stable across task retries.
        spread_by=F.struct("record_id", F.spark_partition_id()),
    )
    position_ts = F.col("position.ingest_ts")
    tolerance = seconds(MATCH_WINDOW_SECONDS)
    pair = F.struct("position", F.struct(*BOARD_UPDATE_SCHEMA.names).alias("update"))
    match = F.when(
        F.col("ingest_ts").between(position_ts - tolerance, position_ts + tolerance),
        pair,
    ).alias("pair")
    return merge_summaries(
        current_stop_updates.select(*MATCH_KEY, match, _first_prediction())
    )


def trip_states(
    positions: DataFrame, updates: DataFrame, routes: Sequence[str] = ()
) -> DataFrame:
    """Compute the unformatted board directly from positions and stop updates, without building the tracking table.

    Delays come from the last update matching the latest position. ``scheduled_arrival`` is the first arrival time
    recorded for that trip and stop.
    """
    return _to_trip_states(summarize_current_stops(positions, updates, routes))


def trip_states_from_summaries(summaries: DataFrame) -> DataFrame:
    """Compute the same board as ``trip_states`` from merged ``STOP_SUMMARY_SCHEMA`` rows."""
    return _to_trip_states(
        last_per_key(summaries.filter(F.col("pair").isNotNull()), ["trip_id"], ["pair"])
    )


def trip_states_from_tables(tracking: DataFrame, stop_updates: DataFrame) -> DataFrame:
    """Compute the unformatted board from only the ``trip_tracking`` and ``processed_stop_updates`` tables.

    These tables do not preserve ingestion order, so ties on a trip's latest ``event_timestamp`` are broken by row hash
    to avoid biasing the delay. ``scheduled_arrival`` is the earliest non-zero arrival time for that trip and stop.
    """
    latest = last_per_key(
        tracking.withColumn("lot", F.xxhash64("*")),
        ["trip_id"],
        ("event_timestamp", "lot"),
    )
    arrivals = stop_updates.groupBy(
        "trip_id", F.col("stop_id").alias("current_stop_id")
    ).agg(F.zeroifnull(F.min(F.nullifzero("arrival_time"))).alias("scheduled_arrival"))
    return latest.join(arrivals, ["trip_id", "current_stop_id"], "left").select(
        *_STATE_COLUMNS
    )


def format_board(states: DataFrame, now: int | None = None) -> DataFrame:
    """Format the board for display as of ``now`` (Unix seconds), which defaults to the current time."""
    reference_time = F.unix_timestamp() if now is None else F.lit(now)
    return states.select(
        *BOARD_ORDER,
        "current_stop_id",
        status_label(F.col("current_status")).alias("status"),
        delay_label(F.col("arrival_delay")).alias("delay"),
        time_to_stop_label(
            F.col("scheduled_arrival"), F.col("arrival_delay"), reference_time
        ).alias("time_to_stop"),
    ).orderBy(*BOARD_ORDER)


def trips_by_route(board: DataFrame) -> DataFrame:
    """Count active trips per route, in descending order."""
    counts = board.groupBy("route_id").agg(F.count("*").alias("active_trips"))
    return counts.orderBy(F.desc("active_trips"), "route_id")


def headline(board: DataFrame) -> DataFrame:
    """Return one summary row with the board's trip count, route count and sorted list of available routes."""
    route_counts = board.groupBy("route_id").count()
    return route_counts.agg(
        F.zeroifnull(F.sum("count")).alias("active_trips"),
        F.count("route_id").alias("routes"),
        F.sort_array(F.collect_list("route_id")).alias("route_list"),
    )


def get_current_stop_arrivals(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest stop of every trip, tracked or not, with its first recorded arrival time (null if none)."""
    latest = last_per_key(
        with_defaults(positions, *_POSITION_COLUMNS), ["trip_id"], EVENT_TIME_ORDER
    )
    arrivals = (
        with_defaults(updates, *MATCH_KEY, *STOP_ORDER, "arrival_time")
        .groupBy(*MATCH_KEY)
        .agg(F.min_by("arrival_time", F.struct(*STOP_ORDER)).alias("scheduled_arrival"))
    )
    return latest.join(arrivals, list(MATCH_KEY), "left").select(
        "trip_id",
        "route_id",
        F.col("stop_id").alias("current_stop_id"),
        "event_timestamp",
        "scheduled_arrival",
    )


def format_labels_at_ingest(updates: DataFrame) -> DataFrame:
    """Format the board labels for each prediction as of its ingestion time."""
    delay = F.col("arrival_delay")
    return updates.select(
        "record_id",
        "stop_index",
        delay_label(delay).alias("delay"),
        time_to_stop_label(
            F.col("arrival_time"), delay, F.unix_seconds("ingest_ts")
        ).alias("time_to_stop"),
    )
