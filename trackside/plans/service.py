"""Queries on service performance: punctuality, headways, stalls and prediction accuracy."""

from pyspark.sql import DataFrame, SparkSession

from trackside.jobs.training import store_trip_sketches
from trackside.operators import calls, movements, profiles
from trackside.plans.tracking import REPORT_TIME
from trackside.session import new_work_dir
from trackside.sources.tables import read_flat_tables, read_input


def stop_next_arrivals(
    spark: SparkSession, data_dir: str, now: int = REPORT_TIME
) -> DataFrame:
    """Return the next three arrivals at each stop."""
    return calls.get_next_arrivals(read_input(spark, data_dir, "stop_updates"), now)


def route_punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance by route and hour of day, rolled up to route and network totals."""
    return calls.compute_punctuality(read_input(spark, data_dir, "stop_updates"))


def worst_stops_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stops with the highest mean arrival delay on each route."""
    return calls.rank_worst_stops(read_input(spark, data_dir, "stop_updates"))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headways between consecutive trains at each stop, and count bunched arrivals."""
    return movements.headways(read_input(spark, data_dir, "vehicle_positions"))


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error between predicted and observed arrival times, by prediction horizon."""
    return movements.compute_prediction_errors(*read_flat_tables(spark, data_dir))


def trip_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate positions and stop updates into one summary row per train run."""
    return movements.summarize_runs(*read_flat_tables(spark, data_dir))


def trip_start_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's start date and start time strings into timestamps."""
    return movements.parse_start_timestamps(
        read_input(spark, data_dir, "vehicle_positions")
    )


def stalled_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trains that kept reporting the same stop for at least three minutes."""
    return movements.detect_stalls(read_input(spark, data_dir, "vehicle_positions"))


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each route's arrival delays."""
    return profiles.estimate_delay_quantiles(
        read_input(spark, data_dir, "stop_updates")
    )


def distinct_trips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a trip sketch per route and day, and use them to estimate distinct trips at each aggregation level."""
    sketches = store_trip_sketches(
        read_input(spark, data_dir, "stop_updates"),
        new_work_dir(spark, "trip-sketches"),
    )
    return profiles.estimate_distinct_trips(sketches)


def frequent_late_stops_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter stops that account for a significant share of all late predictions."""
    return profiles.find_frequent_late_stops(
        read_input(spark, data_dir, "stop_updates")
    )
