"""Queries for the anomaly page. All results cover only the events with the largest forecast errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.labels import anomaly_marker, decimal_label, delay_label
from trackside.schemas import STOP_ORDER

MAX_PAGE_EVENTS = 500

_ID_COLUMNS = ("record_id", "stop_index")
_LOCATION_COLUMNS = ("route_id", "trip_id", "stop_id")
EVENT_COLUMNS = (
    *_ID_COLUMNS,
    *_LOCATION_COLUMNS,
    "arrival_delay",
    "predicted_delay",
    "residual",
    "is_anomaly",
)


def get_top_residuals(scores: DataFrame, limit: int = MAX_PAGE_EVENTS) -> DataFrame:
    """Select the page's events by descending residual, with unscored events last and ties in ingestion order."""
    return (
        scores.select(*EVENT_COLUMNS, "ingest_ts")
        .orderBy(F.desc_nulls_last("residual"), *STOP_ORDER)
        .limit(limit)
    )


def _summary_metrics() -> list[Column]:
    scored_count = F.count("predicted_delay")
    anomaly_count = F.count_if("is_anomaly")
    return [
        F.count("*").alias("events"),
        scored_count.alias("scored"),
        anomaly_count.alias("anomalies"),
        decimal_label(F.try_divide(100 * anomaly_count, scored_count), "%").alias(
            "anomaly_rate"
        ),
    ]


def headline(page: DataFrame) -> DataFrame:
    """Return one summary row with the page's event, scored event and anomaly counts, plus the anomaly rate."""
    return page.agg(*_summary_metrics())


def ranking(page: DataFrame) -> DataFrame:
    """Rank the page's events by residual in ``place`` and append the summary metrics to each row."""
    residual = F.col("residual")
    entry = F.struct(
        residual.isNull(),
        -residual,
        *STOP_ORDER,
        F.struct(*EVENT_COLUMNS).alias("event"),
    )
    aggregated = page.agg(
        F.sort_array(F.collect_list(entry))["event"].alias("entries"),
        *_summary_metrics(),
    )
    ranked = aggregated.select(F.posexplode("entries").alias("index", "event"), "*")
    return ranked.select(
        (F.col("index") + 1).alias("place"), "event.*", *aggregated.columns[1:]
    )


def flagged_by_route(page: DataFrame) -> DataFrame:
    """Count the page's anomalies per route, in descending order. Routes with no anomalies are omitted."""
    counts = (
        page.filter("is_anomaly")
        .groupBy("route_id")
        .agg(F.count("*").alias("anomalies"))
    )
    return counts.orderBy(F.desc("anomalies"), "route_id")


def scored_events(page: DataFrame) -> DataFrame:
    """Format the page's scored events for display, with a marker on anomalies."""
    return page.filter(F.col("predicted_delay").isNotNull()).select(
        *_ID_COLUMNS,
        anomaly_marker(F.col("is_anomaly")).alias("marker"),
        *_LOCATION_COLUMNS,
        delay_label(F.col("arrival_delay")).alias("delay"),
        delay_label(F.col("predicted_delay")).alias("predicted"),
        decimal_label(F.col("residual")).alias("residual_text"),
    )


def flagged_events(page: DataFrame) -> DataFrame:
    """Format the page's anomalies for display."""
    return scored_events(page.filter("is_anomaly")).drop("marker")
