"""Profiling for the stop table: data quality metrics and summaries that use bounded memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.columns import has_text, is_blank, with_defaults
from trackside.functions.times import utc_date
from trackside.operators.calls import (
    LATE_THRESHOLD_SECONDS,
    MAX_PLAUSIBLE_DELAY,
    rollup_level,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# HyperLogLog (HLL) sketches with 2**15 registers estimate distinct counts with a standard error of 0.6%.
_SKETCH_BITS = 15


def profile_data_quality(updates: DataFrame) -> DataFrame:
    """Count duplicate, incomplete and implausible rows per route and UTC day, before defaults mask missing values."""
    delay = F.col("arrival_delay")
    arrival = F.col("arrival_time")
    departure = F.col("departure_time")
    checks = {
        "no_trip": is_blank(F.col("trip_id")),
        "no_stop": is_blank(F.col("stop_id")),
        "no_delay": delay.isNull(),
        "zero_delay": delay == 0,
        "extreme_delay": ~delay.between(-MAX_PLAUSIBLE_DELAY, MAX_PLAUSIBLE_DELAY),
        "no_time": arrival.isNull() | (arrival <= 0),
        "departs_first": (departure > 0) & (departure < arrival),
    }
    return updates.groupBy("route_id", utc_date("ingest_ts").alias("ingest_date")).agg(
        F.count("*").alias("total_rows"),
        (F.count("*") - F.count_distinct("record_id", "stop_index")).alias(
            "repeated_rows"
        ),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )


def estimate_delay_quantiles(updates: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of each route's non-null arrival delays."""
    estimates = F.percentile_approx(
        "arrival_delay", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    non_null_delays = with_defaults(
        updates.filter(F.col("arrival_delay").isNotNull()), "route_id", "arrival_delay"
    )
    return non_null_delays.groupBy("route_id").agg(
        F.count("*").alias("updates"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def build_daily_trip_sketches(updates: DataFrame) -> DataFrame:
    """Count updates and build a mergeable HLL sketch of trip IDs per route and UTC day."""
    return (
        with_defaults(
            updates.filter(has_text("trip_id")), "route_id", "trip_id", "ingest_ts"
        )
        .groupBy("route_id", utc_date("ingest_ts").alias("ingest_date"))
        .agg(
            F.count("*").alias("updates"),
            F.hll_sketch_agg("trip_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips per route-day, per route and overall, using only ``build_daily_trip_sketches`` output."""
    trip_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    totals = sketches.rollup("route_id", "ingest_date").agg(
        rollup_level("route_day"),
        F.sum("updates").alias("updates"),
        trip_count.alias("trips"),
    )
    return totals.select("level", "route_id", "ingest_date", "updates", "trips")


def find_frequent_late_stops(
    updates: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return stops that account for at least ``min_share`` of all late predictions.

    The counts are exact. Each task shuffles one counter per stop, which costs no more than a frequent-items sketch.
    """
    late_updates = updates.filter(
        (F.col("arrival_delay") > LATE_THRESHOLD_SECONDS) & has_text("stop_id")
    )
    counts = late_updates.groupBy("stop_id").agg(F.count("*").alias("late_updates"))
    counts_with_total = counts.withColumn(
        "total_late", late_updates.agg(F.count("*")).scalar()
    )
    return counts_with_total.filter(
        F.col("late_updates") >= min_share * F.col("total_late")
    )
