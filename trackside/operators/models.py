"""Models that are fitted once and reused: per-route forecasts, order selection, delay corrections and stop clusters."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trackside.functions import arima, arma_orders
from trackside.functions.columns import has_text
from trackside.functions.memory import reuse_freed_memory
from trackside.functions.times import utc_hour
from trackside.operators.calls import MAX_PLAUSIBLE_DELAY, get_latest_per_call
from trackside.operators.history import MAX_HISTORY, MIN_HISTORY, get_latest_delays
from trackside.schemas import CALL_KEY, DOUBLE, STOP_ORDER, struct
from trackside.session import materialize, get_parallelism

# The four six-hour periods of the UTC day.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

_SERIES_PER_SEARCH = 16
# Predictions at least this many stops ahead share one correction.
_MAX_STOPS_AHEAD = 5
# A correction fitted on this many calls is shrunk by 50%.
_SHRINKAGE_PRIOR_CALLS = 10


def _route_histories(updates: DataFrame) -> DataFrame:
    histories = get_latest_delays(updates, MAX_HISTORY).select("route_id", "history")
    return histories.where(F.size("history") >= MIN_HISTORY)


def _to_matrix(histories: pd.Series) -> np.ndarray:
    matrix = np.full((len(histories), MAX_HISTORY), np.nan)
    for row, history in zip(matrix, histories, strict=True):
        row[: len(history)] = history
    return matrix


def _fit_models(histories: pd.Series) -> pd.DataFrame:
    series = _to_matrix(histories)
    phi, theta = arima.fit(series)
    next_delay, sigma = arima.forecast(series, phi, theta)
    return pd.DataFrame(
        {"phi": phi, "theta": theta, "next_delay": next_delay, "sigma": sigma}
    )


def _fit_orders(histories: pd.Series) -> pd.Series:
    def iter_likelihoods() -> Iterator[np.ndarray]:
        for start in range(0, len(histories), _SERIES_PER_SEARCH):
            yield from arma_orders.fitted_likelihoods(
                _to_matrix(histories.iloc[start : start + _SERIES_PER_SEARCH])
            )

    reuse_freed_memory()
    return pd.Series(list(iter_likelihoods()), dtype=object)


def fit_route_models(updates: DataFrame) -> DataFrame:
    """Fit an ARIMA(1,1,1) model to the latest delays of each route with enough history."""
    fit_udf = F.pandas_udf(
        _fit_models, struct(phi=DOUBLE, theta=DOUBLE, next_delay=DOUBLE, sigma=DOUBLE)
    )
    fitted = _route_histories(updates).withColumn("model", fit_udf("history"))
    return fitted.select(
        "route_id",
        F.size("history").alias("observations"),
        F.element_at("history", -1).alias("last_delay"),
        "model.*",
    )


def forecast_routes(models: DataFrame, steps: int = 10) -> DataFrame:
    """Forecast each route's delay 1 to ``steps`` events ahead. Each difference is ``phi`` times the previous one."""
    phi = F.col("phi")
    last_delay = F.col("last_delay")
    forecast = last_delay + (F.col("next_delay") - last_delay) * (
        1 - F.pow(phi, "step")
    ) / (1 - phi)
    exploded = models.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    return exploded.select(
        "route_id",
        "step",
        "observations",
        "last_delay",
        "phi",
        "theta",
        forecast.alias("forecast"),
    )


def compare_orders(updates: DataFrame) -> DataFrame:
    """Compute each ARMA order's log-likelihood and AIC on a route's differenced recent delays, unless constant."""
    non_constant = _route_histories(updates).where(
        F.array_min("history") < F.array_max("history")
    )
    likelihoods = F.pandas_udf(_fit_orders, ArrayType(DOUBLE))("history")
    p, q = (
        F.lit(list(terms))[F.col("order")]
        for terms in zip(*arma_orders.ORDERS, strict=True)
    )
    return (
        non_constant.repartition(
            get_parallelism(updates.sparkSession), F.xxhash64("route_id")
        )
        .select("route_id", F.posexplode(likelihoods).alias("order", "log_likelihood"))
        .select("route_id", p.alias("p"), q.alias("q"), "log_likelihood")
        .withColumn(
            "aic", 2 * (F.col("p") + F.col("q") + 1) - 2 * F.col("log_likelihood")
        )
        .withColumn(
            "is_best",
            F.row_number().over(Window.partitionBy("route_id").orderBy("aic", "p", "q"))
            == 1,
        )
    )


def _filter_plausible_delays(updates: DataFrame) -> DataFrame:
    return updates.where(
        F.col("arrival_delay").between(-MAX_PLAUSIBLE_DELAY, MAX_PLAUSIBLE_DELAY)
    )


def compute_call_outcomes(updates: DataFrame) -> DataFrame:
    """Return each call's first and final plausible delays, their ingestion times, and the initial horizon in stops."""
    report = F.struct(*STOP_ORDER, "arrival_delay")
    first, final = F.min(report), F.max(report)
    calls = (
        _filter_plausible_delays(updates).where(has_text(*CALL_KEY)).groupBy(*CALL_KEY)
    )
    return calls.agg(
        first["arrival_delay"].alias("first_delay"),
        final["arrival_delay"].alias("final_delay"),
        first["ingest_ts"].alias("first_ts"),
        final["ingest_ts"].alias("final_ts"),
        F.least(first["stop_index"], F.lit(_MAX_STOPS_AHEAD)).alias("stops_ahead"),
    )


def fit_correction(calls: DataFrame, feature: str) -> DataFrame:
    """Fit an additive ``correction`` from ``predicted_delay`` to ``final_delay`` for each value of ``feature``.

    Uses the median residual, which minimizes absolute error and is robust to outliers, shrunk for small samples.
    """
    residual = F.col("final_delay") - F.col("predicted_delay")
    num_calls = F.count("*")
    correction = (
        F.percentile_approx(residual, 0.5, 1000)
        * num_calls
        / (num_calls + _SHRINKAGE_PRIOR_CALLS)
    )
    return calls.groupBy(feature).agg(correction.alias("correction"))


def apply_correction(
    calls: DataFrame, corrections: DataFrame, feature: str
) -> DataFrame:
    """Add the fitted corrections to ``predicted_delay``, leaving it unchanged for unseen values of ``feature``."""
    corrected = F.col("predicted_delay") + F.zeroifnull("correction")
    return (
        calls.join(corrections, feature, "left")
        .withColumn("predicted_delay", corrected)
        .drop("correction")
    )


def build_stop_profiles(updates: DataFrame) -> DataFrame:
    """Compute each stop's mean final delay per day part, imputing its overall mean for parts without calls."""
    delay = F.col("arrival_delay")
    day_part = F.floor(utc_hour("ingest_ts") * len(DAY_PARTS) / 24)
    means = (
        F.coalesce(F.avg(F.when(day_part == index, delay)), F.avg(delay)).alias(name)
        for index, name in enumerate(DAY_PARTS)
    )
    return (
        get_latest_per_call(_filter_plausible_delays(updates), "arrival_delay")
        .groupBy("stop_id")
        .agg(*means)
    )


def cluster_stops(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster stop profiles with k-means and add the resulting ``cluster_id``."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.array(*DAY_PARTS)))
    model = KMeans(
        k=num_clusters,
        predictionCol="cluster_id",
        solver="row",
        maxIter=100,
        tol=1e-3,
        seed=0,
    ).fit(points)
    return model.transform(points).drop("features")
