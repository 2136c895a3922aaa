"""Lightweight alternatives to the ARIMA detector: rolling mean, exponential smoothing and per-stop baselines."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.columns import has_text, with_defaults
from trackside.functions.moments import Moments, exact_square
from trackside.functions.times import HOUR, period_start, seconds
from trackside.operators.detector import ANOMALY_SIGMAS
from trackside.operators.groups import last_per_key, salted_join
from trackside.operators.history import MIN_HISTORY, DelaySeries, select_delay_events
from trackside.schemas import STOP_ORDER
from trackside.session import materialize

EPISODE_GAP_SECONDS = 600
# Smoothing factor (alpha): the weight of the latest delay in a route's smoothed level.
SMOOTHING = 0.1

# After this many events, a level's weight has decayed to about 1e-47, far below double precision.
_SMOOTHING_LOOKBACK = 1024
_PLATFORM_KEY = ("route_id", "stop_id")


def _moments() -> Moments:
    size = F.col("history_size")
    return Moments(
        F.when(size >= MIN_HISTORY, size),
        F.col("history_sum"),
        F.col("history_squares"),
    )


def _with_moments(series: DelaySeries) -> DataFrame:
    delay = F.col("arrival_delay")
    return series.with_history(history_sum=delay, history_squares=exact_square(delay))


def _score(series: DelaySeries) -> DataFrame:
    delay = F.col("arrival_delay")
    moments = _moments()
    return _with_moments(series).withColumns(
        {
            "predicted_delay": moments.mean(),
            "residual": F.abs(delay - moments.mean()),
            "sigma": moments.sigma(),
            "is_anomaly": moments.is_outlier(delay, ANOMALY_SIGMAS),
        }
    )


def score_with_rolling_mean(updates: DataFrame, *detail_columns: str) -> DataFrame:
    """Score each distinct stop update with the three-sigma rule, using the rolling mean as the forecast."""
    events = select_delay_events(updates, *detail_columns)
    return _score(DelaySeries(events)).select(
        *events.columns, "predicted_delay", "residual", "sigma", "is_anomaly"
    )


def sweep_thresholds(
    updates: DataFrame, multipliers: Sequence[int] = (2, 3, 4, 5)
) -> DataFrame:
    """Count the events that the rolling mean would flag per route at each sigma multiplier."""
    moments = _moments()

    def count_anomalies(multiplier: int) -> Column:
        anomaly_count = F.count_if(
            moments.is_outlier(F.col("arrival_delay"), multiplier)
        )
        return F.struct(
            F.lit(multiplier).alias("multiplier"), anomaly_count.alias("anomalies")
        )

    return (
        _with_moments(DelaySeries(select_delay_events(updates)))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("events"),
            F.count(moments.size).alias("scored"),
            F.array(*map(count_anomalies, multipliers)).alias("sweep"),
        )
        .select("*", F.inline("sweep"))
        .select("route_id", "multiplier", "events", "scored", "anomalies")
        .withColumn("anomaly_share", F.try_divide("anomalies", "scored"))
    )


def group_anomaly_episodes(
    updates: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize each route's rolling-mean anomalies into episodes separated by more than ``gap_seconds``."""
    series = DelaySeries(select_delay_events(updates, "trip_id"))
    flagged = materialize(
        _score(series)
        .where("is_anomaly")
        .select("route_id", *STOP_ORDER, "trip_id", "residual")
    )
    return (
        series.timeline.stretches(
            flagged,
            F.col("ingest_ts"),
            lambda prev, curr: curr > prev + seconds(gap_seconds),
        )
        .groupBy("route_id", "stretch")
        .agg(
            F.min("ingest_ts").alias("first_ts"),
            F.max("ingest_ts").alias("last_ts"),
            F.count("*").alias("anomalies"),
            F.count_distinct("trip_id").alias("trips"),
            F.max("residual").alias("max_residual"),
        )
        .drop("stretch")
    )


def _smooth(delays: np.ndarray, positions: np.ndarray, first: int) -> tuple[np.ndarray]:
    return (
        pd.Series(delays).ewm(alpha=SMOOTHING, adjust=False).mean().to_numpy()[first:],
    )


def compute_hourly_smoothed_delays(
    events: DataFrame, open_hours: DataFrame
) -> DataFrame:
    """Compute hourly exponentially smoothed delays, resuming from each route's latest hour in ``open_hours``.

    Each output row also includes the ordering columns of the last event ingested in that hour.
    """
    initial_levels = open_hours.select(
        "route_id", F.array("closing_level").alias("history")
    )
    series = DelaySeries(events, earlier=initial_levels)
    smoothed = series.apply(
        _smooth,
        "closing_level",
        lookback=_SMOOTHING_LOOKBACK,
        size=32 * _SMOOTHING_LOOKBACK,
    ).select(
        "route_id",
        period_start("ingest_ts", HOUR).alias("hour_start"),
        *STOP_ORDER,
        F.lit(1).alias("updates"),
        "closing_level",
        F.col("closing_level").alias("peak_level"),
    )
    return last_per_key(
        smoothed.unionByName(open_hours),
        ("route_id", "hour_start"),
        STOP_ORDER,
        updates=F.sum("updates"),
        peak_level=F.max("peak_level"),
    )


def usual_delays(updates: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of non-null delays for each route and stop with enough history."""
    delay = F.col("arrival_delay")
    return (
        updates.where(has_text(*_PLATFORM_KEY) & delay.isNotNull())
        .select("record_id", "stop_index", *_PLATFORM_KEY, delay)
        .distinct()
        .groupBy(*_PLATFORM_KEY)
        .agg(
            F.count("*").alias("history_size"),
            F.sum(delay).alias("history_sum"),
            F.sum(exact_square(delay)).alias("history_squares"),
        )
        .where(F.col("history_size") >= MIN_HISTORY)
    )


def score_against_baseline(stops: DataFrame, baseline_stats: DataFrame) -> DataFrame:
    """Score every stop row that has an arrival delay against the ``usual_delays`` baseline for its route and stop."""
    delay = F.col("arrival_delay")
    baseline = _moments()
    events = with_defaults(
        stops.where(delay.isNotNull()),
        "record_id",
        "stop_index",
        *_PLATFORM_KEY,
        "arrival_delay",
    )
    return salted_join(
        events, baseline_stats, _PLATFORM_KEY, "record_id", "left"
    ).select(
        *events.columns,
        baseline.mean().alias("usual_delay"),
        baseline.sigma().alias("sigma"),
        baseline.is_outlier(delay, ANOMALY_SIGMAS).alias("is_anomaly"),
    )
