"""Queries that fit, compare and apply delay models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.jobs.training import FinalDelayModel, store_route_models
from trackside.operators import detector, models
from trackside.operators.entities import stop_rows
from trackside.schemas import CALL_KEY
from trackside.session import materialize, new_work_dir
from trackside.sources.tables import read_input

# Default train/test cutoff for the final delay model: 2025-03-06 00:00 UTC.
TRAINING_END = 1741219200


def arima_route_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store one delay model per route, and forecast each route's next ten delays from the stored model."""
    models_df = store_route_models(
        read_input(spark, data_dir, "stop_updates"), new_work_dir(spark, "route-models")
    )
    return models.forecast_routes(models_df)


def arima_periodic_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the delay of every stop update, refitting each route's model only every 50 events."""
    return detector.forecast_with_periodic_refit(
        read_input(spark, data_dir, "stop_updates")
    )


def arima_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ARIMA orders to find the best fit for each route's most recent delays."""
    return models.compare_orders(read_input(spark, data_dir, "stop_updates"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the detector's forecast error with two baselines per route, to check whether fitting is worthwhile."""
    return detector.backtest(stop_rows(read_input(spark, data_dir, "feed_entities")))


def final_delay_model(
    spark: SparkSession, data_dir: str, training_end: int = TRAINING_END
) -> DataFrame:
    """Train and save the final delay model on the calls that ended before ``training_end``, and predict later ones."""
    calls_df = materialize(
        models.compute_call_outcomes(read_input(spark, data_dir, "stop_updates"))
    )
    model = FinalDelayModel(spark, new_work_dir(spark, "final-delay"))
    end = F.timestamp_seconds(F.lit(training_end))
    model.train(calls_df.filter(F.col("final_ts") < end))
    predictions_df = model.predict(calls_df.filter(F.col("first_ts") >= end))
    return predictions_df.select(
        *CALL_KEY, "first_delay", "final_delay", "predicted_delay"
    )


def stop_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stops into five clusters by their time-of-day delay profiles."""
    return models.cluster_stops(
        models.build_stop_profiles(read_input(spark, data_dir, "stop_updates"))
    )
