"""Train movements derived from vehicle positions: arrivals, stalls, state transitions and activity sessions."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trackside.functions.columns import has_text
from trackside.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    seconds,
    parse_start_timestamp,
)
from trackside.operators.timeline import Timeline, max_before, last_before
from trackside.schemas import AT_STOP, CALL_KEY, RECORD_ORDER, RUN_KEY, STOP_ORDER

# All thresholds are in seconds.
STALL_SECONDS = 180
BUNCHED_HEADWAY = 120
MAX_HEADWAY = 3600
SESSION_GAP_SECONDS = 600
CLOCK_TOLERANCE = 300

# State rows from earlier micro-batches have ``is_new`` = 0, so they sort before rows from the current batch.
STREAM_ORDER = ("is_new", *RECORD_ORDER)


def _at_stop_reports(positions: DataFrame) -> DataFrame:
    is_at_stop = (
        has_text(*CALL_KEY)
        & (F.col("current_status") == AT_STOP)
        & (F.col("event_timestamp") > 0)
    )
    return positions.filter(is_at_stop).select(
        *CALL_KEY, F.col("event_timestamp").alias("arrival")
    )


def get_observed_arrivals(positions: DataFrame) -> DataFrame:
    """Return the earliest at-stop event time for each call, in Unix seconds."""
    return (
        _at_stop_reports(positions)
        .groupBy(*CALL_KEY)
        .agg(F.min("arrival").alias("arrival"))
    )


def headways(positions: DataFrame) -> DataFrame:
    """Compute each stop's headway statistics, bunching count and expected wait for a randomly arriving rider."""
    arrivals = (
        get_observed_arrivals(positions)
        .groupBy("stop_id", "arrival")
        .agg((F.count("*") - 1).alias("zero_gaps"))
    )
    timeline = Timeline(_at_stop_reports(positions), ["stop_id"], ["arrival"])
    elapsed = F.col("arrival") - F.col("before")
    headway = F.when(elapsed <= MAX_HEADWAY, elapsed)
    num_headways = F.count(headway) + F.sum("zero_gaps")
    return (
        timeline.scan(arrivals, before=last_before(F.col("arrival")))
        .groupBy("stop_id")
        .agg(
            num_headways.alias("headways"),
            F.try_divide(F.zeroifnull(F.sum(headway)), num_headways).alias(
                "mean_headway"
            ),
            (F.count_if(headway < BUNCHED_HEADWAY) + F.sum("zero_gaps")).alias(
                "bunched"
            ),
            F.try_divide(F.sum(headway * headway), 2 * F.sum(headway)).alias(
                "expected_wait"
            ),
        )
        .filter(F.col("headways") > 0)
    )


def compute_prediction_errors(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute predicted vs. observed arrival errors by route and forecast horizon in minutes, up to one hour."""
    predictions = (
        updates.filter(has_text(*CALL_KEY) & (F.col("arrival_time") > 0))
        .select(*CALL_KEY, *STOP_ORDER, "route_id", "arrival_time")
        .distinct()
        .fillna({"route_id": ""})
        .withColumn("hour", period_number("ingest_ts", HOUR))
    )
    # Adding the hour to the join key spreads a hot key across time buckets and still lets AQE split skewed partitions.
    hour = F.floor(F.col("arrival") / HOUR)
    arrivals = get_observed_arrivals(positions).withColumn(
        "hour", F.explode(F.array(hour - 1, hour))
    )
    horizon = F.col("arrival") - F.unix_seconds("ingest_ts")
    error = F.col("arrival_time") - F.col("arrival")
    return (
        predictions.join(arrivals, [*CALL_KEY, "hour"])
        .filter(horizon.between(0, HOUR - 1))
        .groupBy(
            "route_id", F.floor(horizon / MINUTE).cast("int").alias("horizon_minutes")
        )
        .agg(
            F.count("*").alias("predictions"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


def summarize_runs(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize each run found in either table: row counts, first and last seen times, stop count and delays."""
    time_bounds = (
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
    )
    delay = F.col("arrival_delay")

    def group_by_run(df: DataFrame, *columns: str) -> GroupedData:
        return (
            df.filter(has_text(*RUN_KEY))
            .select(*RUN_KEY, *columns)
            .distinct()
            .groupBy(*RUN_KEY)
        )

    position_stats = group_by_run(positions, *RECORD_ORDER, "stop_id").agg(
        F.count("*").alias("positions"),
        *time_bounds,
        F.count_distinct(F.nullif("stop_id", F.lit(""))).alias("stops_seen"),
    )
    update_stats = group_by_run(updates, *STOP_ORDER, "arrival_delay").agg(
        F.count("*").alias("update_rows"),
        *time_bounds,
        F.max(delay).alias("max_delay"),
        F.max_by(delay, F.when(delay.isNotNull(), F.struct(*STOP_ORDER))).alias(
            "final_delay"
        ),
    )
    joined = position_stats.alias("reported").join(
        update_stats.alias("predicted"), list(RUN_KEY), "full"
    )
    return joined.select(
        *RUN_KEY,
        "positions",
        "update_rows",
        F.least("reported.first_seen", "predicted.first_seen").alias("first_seen"),
        F.greatest("reported.last_seen", "predicted.last_seen").alias("last_seen"),
        "stops_seen",
        "max_delay",
        "final_delay",
    ).fillna(0, ["positions", "update_rows", "stops_seen"])


def parse_start_timestamps(positions: DataFrame) -> DataFrame:
    """Return the parsed start timestamp and report count for each distinct trip, start date and start time."""
    group_keys = (*RUN_KEY, "start_time")
    counts = positions.groupBy(*group_keys).agg(
        F.count_distinct("record_id").alias("positions")
    )
    start_ts = parse_start_timestamp(F.col("start_date"), F.col("start_time"))
    return counts.select(*group_keys, start_ts.alias("start_ts"), "positions")


def detect_stalls(positions: DataFrame, min_seconds: int = STALL_SECONDS) -> DataFrame:
    """Find intervals in which a run kept reporting the same stop for at least ``min_seconds``."""
    reports = positions.filter(has_text(*CALL_KEY)).select(*CALL_KEY, *RECORD_ORDER)
    return (
        Timeline(reports, RUN_KEY, RECORD_ORDER)
        .stretches(
            reports,
            F.col("stop_id"),
            lambda previous, current: previous != current,
            distinct=True,
        )
        .groupBy(*CALL_KEY, "stretch")
        .agg(
            F.min_by("record_id", F.struct(*RECORD_ORDER)).alias("first_record_id"),
            F.min("ingest_ts").alias("first_ts"),
            F.max("ingest_ts").alias("last_ts"),
            F.count("*").alias("positions"),
        )
        .filter(F.col("last_ts") >= F.col("first_ts") + seconds(min_seconds))
        .select("first_record_id", *CALL_KEY, "first_ts", "last_ts", "positions")
    )


def _union_with_state(state: DataFrame, reports: DataFrame) -> DataFrame:
    state_rows = state.withColumn("is_new", F.lit(0))
    new_rows = reports.withColumn("is_new", F.lit(1))
    return state_rows.unionByName(new_rows, allowMissingColumns=True)


def transitions(reports: DataFrame, last_transitions: DataFrame) -> DataFrame:
    """Return reports that change a run's stop or status, with the previous state and its start time.

    ``last_transitions`` holds each run's latest transition so far. Those rows are also returned, with ``is_new`` = 0.
    """
    rows = _union_with_state(last_transitions, reports)
    timeline = Timeline(rows, RUN_KEY, STREAM_ORDER)
    state = F.struct("stop_id", "current_status")
    changes = timeline.scan(rows, distinct=True, before=last_before(state)).filter(
        ~state.eqNullSafe(F.col("before"))
    )
    return timeline.scan(
        changes, previous_since=last_before(F.col("ingest_ts"))
    ).withColumns(
        {
            "previous_stop_id": F.col("before.stop_id"),
            "previous_status": F.col("before.current_status"),
        }
    )


def with_lateness(positions: DataFrame, high_watermarks: DataFrame) -> DataFrame:
    """Deduplicate positions and add ``seconds_behind``, which is null unless a position is out of order in its run.

    ``measured`` is the ``event_timestamp`` of a position with a run key and a plausible time. ``high_watermarks``
    holds each run's maximum ``measured`` so far. Those rows are also returned, with ``is_new`` = 0.
    """
    event_time = F.col("event_timestamp")
    measured = F.col("measured")
    is_valid = has_text(*RUN_KEY) & event_time.between(
        1, F.unix_seconds("ingest_ts") + CLOCK_TOLERANCE
    )
    rows = _union_with_state(
        high_watermarks, positions.withColumn("measured", F.when(is_valid, event_time))
    )
    scanned = Timeline(rows, RUN_KEY, STREAM_ORDER).scan(
        rows, distinct=True, newest=max_before(measured)
    )
    return scanned.withColumn(
        "seconds_behind", F.when(measured < F.col("newest"), F.col("newest") - measured)
    )


def sessionize_stops(reports: DataFrame, open_session_stops: DataFrame) -> DataFrame:
    """Sessionize each trip's reports, returning one row per session and stop, with the session number in ``stretch``.

    ``open_session_stops`` holds the per-stop rows of open sessions, each with its session's latest ingestion time.
    """
    new_rows = reports.withColumns(
        {"first_ts": F.col("ingest_ts"), "positions": F.lit(1)}
    )
    rows = open_session_stops.unionByName(new_rows)
    gap = seconds(SESSION_GAP_SECONDS)
    return (
        Timeline(rows, ["trip_id"], RECORD_ORDER)
        .stretches(
            rows.distinct(),
            F.col("ingest_ts"),
            lambda previous, current: current > previous + gap,
        )
        .groupBy("trip_id", "stretch", "stop_id")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max(F.struct(*RECORD_ORDER)).alias("last"),
            F.sum("positions").alias("positions"),
        )
    )


def sessions(session_stops: DataFrame) -> DataFrame:
    """Aggregate the output of ``sessionize_stops`` to one row per session."""
    return session_stops.groupBy("trip_id", "stretch").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last").alias("last"),
        F.max("last.ingest_ts").alias("last_ts"),
        F.sum("positions").alias("positions"),
        F.count_if(has_text("stop_id")).alias("stops"),
    )
