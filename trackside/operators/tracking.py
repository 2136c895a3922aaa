"""Trip tracking: match each position to the stop updates for its trip and stop that arrived within ten minutes of it.

Only the tracking table enumerates the matches. The other operators compute their results without building the pairs,
whose count grows quadratically with the rows per key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.columns import has_text, with_defaults
from trackside.functions.times import period_number, seconds
from trackside.operators.groups import (
    SALT_COLUMN,
    fold_copies,
    salt_join_inputs,
    explode_copies,
)
from trackside.operators.timeline import Timeline, last_before, sum_before
from trackside.schemas import RECORD_ORDER, STOP_ORDER, TRIP_TRACKING
from trackside.session import get_parallelism

MATCH_WINDOW_SECONDS = 600
MATCH_KEY = ("trip_id", "stop_id")
DELAY_COLUMNS = ("arrival_delay", "departure_delay")
POSITION_DETAIL_COLUMNS = (
    "route_id",
    "start_date",
    "current_stop_sequence",
    "current_status",
    "event_timestamp",
)

_NUM_STREAM_SALTS = 8


def _equi_join_conditions(
    left_alias: str, right_alias: str, *join_keys: str
) -> list[Column]:
    return [
        F.col(f"{left_alias}.{key}") == F.col(f"{right_alias}.{key}")
        for key in join_keys
    ]


def _salt_skewed_keys(
    positions: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the updates of each skewed (trip, stop, period) key and replicate its positions for every salt value."""
    if not updates.isStreaming:
        return salt_join_inputs(
            updates, positions, (*MATCH_KEY, "period"), "record_id", count_now=True
        )[::-1]
    # Rows in Spark's join state cannot be re-salted, so streams always salt trip '', which all records without a trip ID share.
    num_salts = F.when(F.col("trip_id") == "", _NUM_STREAM_SALTS).otherwise(1)
    replicated_positions = positions.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return replicated_positions, updates.withColumn(
        SALT_COLUMN, F.pmod(F.hash("record_id"), num_salts)
    )


def _join_positions_to_updates(positions: DataFrame, updates: DataFrame) -> DataFrame:
    tolerance = seconds(MATCH_WINDOW_SECONDS)
    update_ts = F.col("update.ingest_ts")
    first_period = period_number(
        F.col("ingest_ts") - tolerance, 2 * MATCH_WINDOW_SECONDS
    )
    salted_positions, salted_updates = _salt_skewed_keys(
        positions.withColumn(
            "period", F.explode(F.array(first_period, first_period + 1))
        ),
        updates.withColumn(
            "period", period_number("ingest_ts", 2 * MATCH_WINDOW_SECONDS)
        ),
    )
    join_conditions = [
        *_equi_join_conditions("position", "update", *MATCH_KEY, "period", SALT_COLUMN),
        F.col("position.ingest_ts").between(
            update_ts - tolerance, update_ts + tolerance
        ),
    ]
    return salted_positions.alias("position").join(
        salted_updates.alias("update"), join_conditions
    )


def _prepare_join_inputs(
    positions: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        with_defaults(positions, *MATCH_KEY, *RECORD_ORDER, *POSITION_DETAIL_COLUMNS),
        with_defaults(updates, *MATCH_KEY, *STOP_ORDER, *DELAY_COLUMNS),
    )


def find_matching_pairs(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per position and matching update, with the update's order and delay columns in the ``update`` struct.

    The join key includes a twenty-minute time bucket, so each row is compared only with rows close in time. Keys that
    are skewed even within one bucket are salted. For batch input, keys are counted eagerly, once for all uses of the
    result. Streaming input requires a watermark on ``ingest_ts``.
    """
    update = F.struct(*(f"update.{name}" for name in (*STOP_ORDER, *DELAY_COLUMNS)))
    return _join_positions_to_updates(*_prepare_join_inputs(positions, updates)).select(
        "position.*", update.alias("update")
    )


def to_tracking_rows(pairs: DataFrame) -> DataFrame:
    """Project the output of ``find_matching_pairs`` to the trip tracking schema."""
    derived_cols = {
        "current_stop_id": F.col("stop_id"),
        **{name: F.col("update")[name] for name in DELAY_COLUMNS},
    }
    return pairs.withColumns(derived_cols).select(*TRIP_TRACKING.names)


def track_trips(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one trip tracking row for every matching pair."""
    return to_tracking_rows(find_matching_pairs(positions, updates))


def track_stored_trips(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Run ``track_trips`` on stored tables, which may contain any number of duplicates written by restarts.

    If a sample shows enough duplicates to overload a task, they are collapsed before the join and exploded afterwards.
    """
    join_inputs = _prepare_join_inputs(positions, updates)
    if not any(
        Timeline(df, MATCH_KEY, RECORD_ORDER).has_heavy_ties for df in join_inputs
    ):
        return track_trips(positions, updates)
    update = F.struct(*DELAY_COLUMNS, "update.copies").alias("update")
    collapsed_pairs = _join_positions_to_updates(*map(fold_copies, join_inputs)).select(
        "position.*", update
    )
    num_partitions = get_parallelism(positions.sparkSession)
    per_position = explode_copies(
        collapsed_pairs.repartition(num_partitions)
    ).withColumn("copies", F.col("update")["copies"])
    return to_tracking_rows(explode_copies(per_position.repartition(num_partitions)))


def compute_match_intervals(updates: DataFrame) -> DataFrame:
    """Return the time intervals in which a position would match an update, one per trip, stop and ten-minute bucket.

    Updates in the same bucket are less than ten minutes apart, so their match windows merge into one interval.
    """
    tolerance = seconds(MATCH_WINDOW_SECONDS)
    return (
        with_defaults(updates, *MATCH_KEY, "ingest_ts")
        .groupBy(
            *MATCH_KEY, period_number("ingest_ts", MATCH_WINDOW_SECONDS).alias("period")
        )
        .agg(
            (F.min("ingest_ts") - tolerance).alias("opens"),
            (F.max("ingest_ts") + tolerance).alias("closes"),
        )
    )


def filter_by_match(
    positions: DataFrame, intervals: DataFrame, *, matched: bool
) -> DataFrame:
    """Keep the positions inside any interval from ``compute_match_intervals``, or outside all if ``matched`` is false.

    ``positions`` must already have defaults applied.
    """
    period = F.col("period")
    exploded_intervals = intervals.withColumn(
        "period", F.explode(F.array(period - 1, period, period + 1))
    )
    join_conditions = [
        *_equi_join_conditions("position", "span", *MATCH_KEY),
        period_number("ingest_ts", MATCH_WINDOW_SECONDS) == period,
        F.col("ingest_ts").between(F.col("opens"), F.col("closes")),
    ]
    # Use a sort-merge join rather than a broadcast, because Spark's size estimate ignores the exploded rows.
    return positions.alias("position").join(
        exploded_intervals.alias("span").hint("merge"),
        join_conditions,
        "semi" if matched else "anti",
    )


def join_delays_as_of(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of join each distinct position to the latest update for its trip and stop, if it is within the match window."""
    position_events = positions.select(
        *MATCH_KEY,
        *RECORD_ORDER,
        F.lit(0).alias("stop_index"),
        F.lit(1).alias("is_position"),
    )
    update_events = updates.filter(has_text(*MATCH_KEY)).select(
        *MATCH_KEY, *STOP_ORDER, *DELAY_COLUMNS
    )
    events = position_events.unionByName(
        update_events.withColumn("is_position", F.lit(0)), allowMissingColumns=True
    )
    timeline = Timeline(
        events, MATCH_KEY, ("ingest_ts", "is_position", "record_id", "stop_index")
    )
    update = F.when(F.col("is_position") == 0, F.struct(*RECORD_ORDER, *DELAY_COLUMNS))
    recent_update = F.when(
        F.col("newest.ingest_ts") >= F.col("ingest_ts") - seconds(MATCH_WINDOW_SECONDS),
        F.col("newest"),
    )
    return (
        timeline.scan(events, distinct=True, newest=last_before(update))
        .filter(F.col("is_position") == 1)
        .select(
            "record_id",
            *MATCH_KEY,
            recent_update["record_id"].alias("update_record_id"),
            *(recent_update[name].alias(name) for name in DELAY_COLUMNS),
        )
    )


def compute_match_coverage(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the matched positions and matching pairs per route.

    A position's match count is the running count of updates at the end of its window minus the count before its start.
    It is computed twice: over updates from any service day, and over those from the position's own service day.
    """
    position_cols = (*MATCH_KEY, "start_date", "ingest_ts", "route_id")
    edge = F.col("edge")
    copies = F.col("copies")
    order = ("at", "edge")
    window_edges = with_defaults(positions, *position_cols).withColumn(
        "edge", F.explode(F.lit([-1, 1]))
    )
    update_events = with_defaults(
        updates, *MATCH_KEY, "start_date", "ingest_ts"
    ).withColumn("edge", F.lit(0))
    events = window_edges.unionByName(update_events, allowMissingColumns=True)
    events = events.withColumn(
        "at", F.col("ingest_ts") + seconds(MATCH_WINDOW_SECONDS) * edge
    )
    timeline = Timeline(events, MATCH_KEY, order)
    daily_timeline = timeline.subdivided(events, "start_date")
    if timeline.has_heavy_ties:
        weighted = events.groupBy(*events.columns).agg(F.count("*").alias("copies"))
    else:
        weighted = events.withColumn("copies", F.lit(1))

    def count_in_window(name: str) -> Column:
        return (F.max(name) - F.min(name)).alias(name)

    running_update_count = sum_before(F.when(edge == 0, copies))
    with_counts = daily_timeline.scan(
        timeline.scan(weighted, matches=running_update_count),
        same_day=running_update_count,
    )
    match_counts = daily_timeline.grouped(
        with_counts.filter(edge != 0), "ingest_ts", "route_id"
    ).agg(
        F.sum(F.when(edge == 1, copies)).alias("copies"),
        count_in_window("matches"),
        count_in_window("same_day"),
    )
    return match_counts.groupBy("route_id").agg(
        F.sum(copies).alias("positions"),
        F.sum(F.when(F.col("matches") > 0, copies).otherwise(0)).alias(
            "matched_positions"
        ),
        F.sum(copies * F.col("matches")).alias("pairs"),
        F.sum(copies * (F.col("matches") - F.col("same_day"))).alias("other_day_pairs"),
        F.max("matches").alias("max_matches"),
    )
