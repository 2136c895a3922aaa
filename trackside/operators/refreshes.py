"""Compute board changes between refreshes, for any number of refreshes at once and without a full pair join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import seconds
from trackside.operators.board import (
    BOARD_POSITION_SCHEMA,
    BOARD_UPDATE_SCHEMA,
    display_columns,
)
from trackside.operators.timeline import Timeline, max_before, last_before
from trackside.operators.tracking import MATCH_KEY, MATCH_WINDOW_SECONDS
from trackside.session import materialize

REFRESH_SECONDS = 30

# Positions sort before updates with the same timestamp.
_EVENT_ORDER = ("at", "is_update", "record_id", "stop_index")


def next_refresh_second(timestamp: Column) -> Column:
    """Return the Unix time, in seconds, of the first refresh at or after ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div",
        micros + F.pmod(-micros, F.lit(REFRESH_SECONDS * 1_000_000)),
        F.lit(1_000_000),
    )


def _events(positions: DataFrame, updates: DataFrame) -> DataFrame:
    common_cols = *MATCH_KEY, F.col("ingest_ts").alias("at"), "record_id"
    position_events = positions.select(
        *common_cols,
        F.lit(0).alias("stop_index"),
        F.struct(*BOARD_POSITION_SCHEMA.names).alias("position"),
    )
    update_events = updates.select(
        *common_cols, "stop_index", F.struct(*BOARD_UPDATE_SCHEMA.names).alias("update")
    )
    events = position_events.unionByName(update_events, allowMissingColumns=True)
    return events.withColumn("is_update", F.col("position").isNull().cast("int"))


def _within_match_window(position: Column, update: Column) -> Column:
    position_ts = position["ingest_ts"]
    tolerance = seconds(MATCH_WINDOW_SECONDS)
    return update["ingest_ts"].between(position_ts - tolerance, position_ts + tolerance)


def build_trip_timeline(positions: DataFrame, updates: DataFrame) -> Timeline:
    """Build the per-trip event timeline. Pass it to operators as ``timeline`` to avoid recounting and resampling."""
    return Timeline(_events(positions, updates), ["trip_id"], _EVENT_ORDER)


def find_latest_pair_candidates(
    positions: DataFrame, updates: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Return candidate position-update pairs, including every pair that is at some point the latest for its trip.

    Each row has ``trip_id``, ``pair`` and ``at``, the time the pair forms. The latest pair changes only when a position
    gets its first match or the latest position gets a newer match, so each input row yields at most one pair.
    The inputs must already have defaults applied.
    """
    position = F.col("position")
    update = F.col("update")
    events = _events(positions, updates)
    timeline = timeline or build_trip_timeline(positions, updates)
    stop_timeline = timeline.subdivided(events, "stop_id", own_shuffle=True)
    with_neighbors = stop_timeline.scan(
        stop_timeline.scan(events, before=last_before(update)),
        reverse=True,
        after=last_before(update),
    )
    matches = (
        F.when(_within_match_window(position, F.col(side)), F.col(side))
        for side in ("before", "after")
    )
    matched = with_neighbors.withColumn("update", F.coalesce(update, *matches)).filter(
        update.isNotNull()
    )
    match_events = matched.withColumn("at", F.greatest("at", update["ingest_ts"])).drop(
        "before", "after"
    )

    latest_position = F.greatest(position, F.col("leader"))
    with_latest = timeline.scan(match_events, leader=max_before(position))
    pairs = with_latest.filter(
        (latest_position["stop_id"] == F.col("stop_id"))
        & _within_match_window(latest_position, update)
    )
    return pairs.select(
        "trip_id",
        F.struct(latest_position.alias("position"), update).alias("pair"),
        "at",
    )


def get_pairs_per_refresh(
    pairs: DataFrame,
    displayed_pairs: DataFrame,
    first_refresh_second: int | None,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Return each trip's displayed ``pair`` at every ``refresh`` with new data for it, and whether its values ``changed``.

    ``displayed_pairs`` holds the current pair for each ``trip_id``. Refreshes before ``first_refresh_second`` have
    already happened, so older rows from ``find_latest_pair_candidates`` are assigned to that refresh.
    """
    refresh = F.greatest(
        next_refresh_second(F.col("at")), F.lit(first_refresh_second).cast("long")
    ).alias("refresh")
    sentinel_refresh = F.lit(-(2**43))
    candidates = pairs.select("trip_id", refresh, "pair").union(
        displayed_pairs.select("trip_id", sentinel_refresh, "pair")
    )
    # Each trip has one row per refresh, so the timestamp alone determines the sort order.
    order_cols = dict.fromkeys(_EVENT_ORDER, F.lit(0)) | {
        "at": F.timestamp_seconds("refresh")
    }
    latest_pairs = (
        candidates.groupBy("trip_id", "refresh")
        .agg(F.max("pair").alias("pair"))
        .withColumns(order_cols)
    )
    if timeline is None:
        latest_pairs = materialize(latest_pairs)
        timeline = Timeline(latest_pairs, ["trip_id"], _EVENT_ORDER)
    with_previous = timeline.scan(latest_pairs, before=max_before(F.col("pair")))
    previous = F.col("before")
    current = F.greatest("pair", "before")
    changed = previous.isNull() | (
        F.struct(*display_columns(current)) != F.struct(*display_columns(previous))
    )
    results = with_previous.select(
        "trip_id", "refresh", current.alias("pair"), changed.alias("changed")
    )
    return results.filter(F.col("refresh") > sentinel_refresh)
