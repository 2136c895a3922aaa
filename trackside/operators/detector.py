"""Delay anomaly detection with an ARIMA(1,1,1) model refitted to the route's history at every event, plus variants."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions import arima
from trackside.operators.history import (
    MAX_HISTORY,
    MIN_HISTORY,
    DelaySeries,
    select_delay_events,
)
from trackside.schemas import TRIP_DELAY_ANOMALIES

# An event is an anomaly if its forecast error is more than this many standard deviations.
ANOMALY_SIGMAS = 3
REFIT_INTERVAL = 50

EVENT_DETAIL_COLUMNS = ("trip_id", "start_date", "stop_id", "stop_sequence")

_REFITS_PER_BLOCK = 40


def _build_history_matrix(delays: np.ndarray, event_idx: np.ndarray) -> np.ndarray:
    """Build one row of preceding delays per index in ``event_idx``, oldest first and right-padded with NaN.

    The width is fixed because it affects floating-point rounding, and scores must not depend on batch boundaries.
    """
    if not len(event_idx):
        return np.empty((0, 1))
    starts = np.maximum(event_idx - MAX_HISTORY, 0)
    histories = np.lib.stride_tricks.sliding_window_view(
        np.pad(delays, (0, MAX_HISTORY)), MAX_HISTORY
    )[starts]
    histories[np.arange(MAX_HISTORY) >= event_idx[:, None]] = np.nan
    return histories


def _pad_warm_up(length: int, *results: np.ndarray) -> tuple[np.ndarray, ...]:
    """Left-pad each result to ``length`` with NaN for the events that had insufficient history."""
    return tuple(
        np.pad(result, (length - len(result), 0), constant_values=np.nan)
        for result in results
    )


def _apply_or_nan(
    func: Callable[..., tuple[np.ndarray, np.ndarray]], *arrays: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to all rows, setting both outputs to NaN only for rows that fail or give a non-finite result."""
    try:
        results = np.array(func(*arrays))
    except (ArithmeticError, ValueError):
        if (num_rows := len(arrays[0])) <= 1:
            return np.full((2, num_rows), np.nan)
        halves = slice(num_rows // 2), slice(num_rows // 2, None)
        return np.hstack(
            [_apply_or_nan(func, *(array[half] for array in arrays)) for half in halves]
        )
    return np.where(np.isfinite(results).all(axis=0), results, np.nan)


def _fit_and_forecast(histories: np.ndarray) -> np.ndarray:
    return _apply_or_nan(
        arima.forecast, histories, *_apply_or_nan(arima.fit, histories)
    )


def _refit_every_event(
    delays: np.ndarray, positions: np.ndarray, first: int
) -> tuple[np.ndarray, ...]:
    histories = _build_history_matrix(
        delays, np.arange(max(first, MIN_HISTORY), len(delays))
    )
    return _pad_warm_up(len(delays) - first, *_fit_and_forecast(histories))


def _refit_periodically(
    delays: np.ndarray, positions: np.ndarray, first: int
) -> tuple[np.ndarray, ...]:
    event_idx = np.arange(max(first, MIN_HISTORY), len(delays))
    refit_idx, model_idx = np.unique(
        event_idx - (positions[event_idx] - MIN_HISTORY) % REFIT_INTERVAL,
        return_inverse=True,
    )
    phi, theta = _apply_or_nan(arima.fit, _build_history_matrix(delays, refit_idx))[
        :, model_idx
    ]
    predicted, _ = _apply_or_nan(
        arima.forecast, _build_history_matrix(delays, event_idx), phi, theta
    )
    return _pad_warm_up(len(delays) - first, phi, theta, predicted)


def _backtest_forecasts(
    delays: np.ndarray, positions: np.ndarray, first: int
) -> tuple[np.ndarray, ...]:
    event_idx = np.arange(max(first, MIN_HISTORY), len(delays))
    histories = _build_history_matrix(delays, event_idx)
    arima_forecasts, _ = _fit_and_forecast(histories)
    return _pad_warm_up(
        len(delays) - first,
        delays[event_idx - 1],
        np.nanmean(histories, axis=1),
        arima_forecasts,
    )


def flag_anomalies(forecasts: DataFrame, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Add ``residual`` and ``is_anomaly`` based on the nullable ``predicted_delay`` and ``sigma`` columns."""
    residual = F.abs(F.col("arrival_delay") - F.col("predicted_delay"))
    sigma = F.col("sigma")
    is_anomaly = F.coalesce((sigma > 0) & (residual > sigmas * sigma), F.lit(False))
    return forecasts.withColumns({"residual": residual, "is_anomaly": is_anomaly})


def score_series(series: DelaySeries) -> DataFrame:
    """Return one anomaly table row per event. The series must include ``EVENT_DETAIL_COLUMNS``."""
    return flag_anomalies(
        series.apply(_refit_every_event, "predicted_delay", "sigma")
    ).select(*TRIP_DELAY_ANOMALIES.names)


def detect_anomalies(updates: DataFrame) -> DataFrame:
    """Return one anomaly table row per distinct stop update."""
    return score_series(
        DelaySeries(select_delay_events(updates, *EVENT_DETAIL_COLUMNS))
    )


def forecast_with_periodic_refit(updates: DataFrame) -> DataFrame:
    """Forecast every distinct stop update from its own history, with coefficients refitted at every 50th event."""
    output_columns = ("phi", "theta", "predicted_delay")
    series = DelaySeries(select_delay_events(updates))
    # Align block boundaries with refits so that each model is fitted exactly once.
    return series.apply(
        _refit_periodically, *output_columns, size=_REFITS_PER_BLOCK * REFIT_INTERVAL
    ).select(
        "record_id",
        "stop_index",
        "route_id",
        (F.col("position") + 1).alias("event_number"),
        "arrival_delay",
        *output_columns,
        F.abs(F.col("arrival_delay") - F.col("predicted_delay")).alias("residual"),
    )


def backtest(stops: DataFrame) -> DataFrame:
    """Compute the mean absolute error per route for ARIMA and two baselines. Expects deduplicated stop rows."""
    models = ("last_value", "rolling_mean", "arima")
    forecasts = DelaySeries(select_delay_events(stops), unique=True).apply(
        _backtest_forecasts, *models
    )
    errors = {
        model: F.abs(F.col("arrival_delay") - F.coalesce(model, "last_value"))
        for model in models
    }
    return (
        forecasts.filter(F.col("last_value").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count("*").alias("forecasts"),
            *(F.avg(error).alias(f"{model}_mae") for model, error in errors.items()),
        )
    )
