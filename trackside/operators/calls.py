"""Call-level predictions and metrics derived from stop updates. A call is one run of a train at one stop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.columns import has_text
from trackside.functions.times import utc_hour
from trackside.operators.groups import last_per_key, top_n_per_key
from trackside.operators.timeline import Timeline, last_before, sum_before
from trackside.schemas import CALL_KEY, STOP_ORDER

# Delay thresholds in seconds: the on-time range, the point at which a train starts delaying others, and the largest
# absolute delay considered valid.
EARLIEST_ON_TIME, LATEST_ON_TIME = -60, 300
LATE_THRESHOLD_SECONDS = 120
MAX_PLAUSIBLE_DELAY = 3600

PREDICTION_COLUMNS = (
    "arrival_delay",
    "arrival_time",
    "departure_delay",
    "departure_time",
)


def get_latest_per_call(updates: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and the ordering columns of each call's latest update, skipping incomplete call keys."""
    return last_per_key(
        updates.filter(has_text(*CALL_KEY)).select(*CALL_KEY, *STOP_ORDER, *columns),
        CALL_KEY,
        STOP_ORDER,
    )


def _final_delays(updates: DataFrame) -> DataFrame:
    updates_with_delay = updates.filter(F.col("arrival_delay").isNotNull())
    return get_latest_per_call(updates_with_delay, "route_id", "arrival_delay").fillna(
        {"route_id": ""}
    )


def rollup_level(detail_level: str) -> Column:
    """Label each row's aggregation level in a rollup by route and one other column."""
    return (
        F.when(F.grouping_id() == 0, detail_level)
        .when(F.grouping_id() == 1, "route")
        .otherwise("all")
        .alias("level")
    )


def compute_punctuality(updates: DataFrame) -> DataFrame:
    """Compute on-time performance by route and UTC hour of day, with route subtotals and a network total."""
    delay = F.col("arrival_delay")
    metrics = {
        "calls": F.count("*"),
        "early": F.count_if(delay < EARLIEST_ON_TIME),
        "late": F.count_if(delay > LATEST_ON_TIME),
        "on_time_share": F.avg(
            delay.between(EARLIEST_ON_TIME, LATEST_ON_TIME).cast("int")
        ),
        "mean_delay": F.avg(delay),
    }
    return (
        _final_delays(updates)
        .withColumn("hour_of_day", utc_hour("ingest_ts"))
        .rollup("route_id", "hour_of_day")
        .agg(
            rollup_level("route_hour"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", "route_id", "hour_of_day", *metrics)
    )


def rank_worst_stops(updates: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` stops on each route by mean final delay."""
    delay = F.col("arrival_delay")
    stop_stats = (
        _final_delays(updates)
        .groupBy("route_id", "stop_id")
        .agg(
            F.count("*").alias("calls"),
            F.avg(delay).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
    ranked = top_n_per_key(
        stop_stats, ["route_id"], [F.desc("mean_delay"), "stop_id"], limit
    )
    return ranked.select(
        "route_id", "place", "stop_id", "calls", "mean_delay", "max_delay"
    )


def get_next_arrivals(updates: DataFrame, now: int, limit: int = 3) -> DataFrame:
    """Return the next ``limit`` arrivals at each stop, using only updates ingested by ``now`` (Unix seconds)."""
    ingested = updates.filter(F.col("ingest_ts") <= F.timestamp_seconds(F.lit(now)))
    due = get_latest_per_call(
        ingested, "route_id", "arrival_delay", "arrival_time"
    ).filter(F.col("arrival_time") >= now)
    ranked = top_n_per_key(
        due, ["stop_id"], ["arrival_time", "trip_id", "start_date"], limit
    )
    seconds_away = (F.col("arrival_time") - now).alias("seconds_away")
    return ranked.select(
        "stop_id",
        "place",
        "trip_id",
        "start_date",
        "route_id",
        "arrival_delay",
        seconds_away,
    )


def build_prediction_versions(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each call's predictions, with a validity interval and report count per version."""
    reports = updates.filter(has_text(*CALL_KEY)).select(
        *CALL_KEY, *STOP_ORDER, *PREDICTION_COLUMNS
    )
    timeline = Timeline(reports, CALL_KEY, STOP_ORDER)
    offset = F.col("offset")
    versioned = timeline.stretches(
        reports,
        F.struct(*PREDICTION_COLUMNS),
        lambda prev, curr: prev != curr,
        distinct=True,
    )
    # A version spans from its first row up to the next version's first row, or to the end of the call.
    version_start = F.when(offset.isNotNull(), F.struct("ingest_ts", "offset"))
    with_next = timeline.scan(
        versioned,
        reverse=True,
        successor=last_before(version_start),
        later=sum_before(F.lit(1)),
    )
    return with_next.filter(offset.isNotNull()).select(
        *CALL_KEY,
        F.col("stretch").cast("int").alias("version"),
        *PREDICTION_COLUMNS,
        F.col("ingest_ts").alias("valid_from"),
        F.col("successor.ingest_ts").alias("valid_to"),
        F.coalesce(F.col("successor.offset") - offset, F.col("later") + 1).alias(
            "reports"
        ),
    )
