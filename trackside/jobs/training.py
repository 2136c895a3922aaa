"""Training jobs that persist models and sketches as tables. Each run overwrites the previous output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.models import (
    apply_correction,
    fit_route_models,
    fit_correction,
)
from trackside.operators.profiles import build_daily_trip_sketches
from trackside.schemas import DOUBLE, INT, TEXT, struct
from trackside.sources.versioned import VersionedTable


def store_route_models(updates: DataFrame, path: str) -> DataFrame:
    """Fit a delay model per route on its latest stop updates, write the models to ``path`` and return the table."""
    models = fit_route_models(updates)
    table = VersionedTable(updates.sparkSession, path, models.schema)
    table.write(models, "fit")
    return table.read()


def store_trip_sketches(updates: DataFrame, path: str) -> DataFrame:
    """Upsert trip sketches by route and ingest date into the table at ``path``, and return the full table.

    ``updates`` must contain complete data for each date it covers. Sketches for other dates are preserved.
    """
    sketches = build_daily_trip_sketches(updates)
    table = VersionedTable(updates.sparkSession, path, sketches.schema)
    table.write(
        table.read()
        .join(sketches, ["route_id", "ingest_date"], "anti")
        .unionByName(sketches),
        "sketches",
    )
    return table.read()


class FinalDelayModel:
    """Predicts a call's final reported delay by correcting the feed's first prediction.

    Trains accumulate delay at every stop, and more at some stops than at others. The model, stored at ``path``, applies
    one correction by the number of remaining stops, then a per-stop correction for the residual error.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._corrections = {
            feature: VersionedTable(
                spark,
                f"{path}/{feature}",
                struct(**{feature: data_type}, correction=DOUBLE),
            )
            for feature, data_type in (("stops_ahead", INT), ("stop_id", TEXT))
        }

    def train(self, calls: DataFrame) -> None:
        """Fit the corrections on completed calls from ``compute_call_outcomes`` and save them."""
        calls = self._uncorrected(calls)
        for feature, table in self._corrections.items():
            table.write(fit_correction(calls, feature), "fit")
            calls = apply_correction(calls, table.read(), feature)

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``predicted_delay`` by applying the saved model to each call's first update."""
        calls = self._uncorrected(calls)
        for feature, table in self._corrections.items():
            calls = apply_correction(calls, table.read(), feature)
        return calls

    @staticmethod
    def _uncorrected(calls: DataFrame) -> DataFrame:
        return calls.withColumn("predicted_delay", F.col("first_delay").cast("double"))
