"""Queries that score arrival delays and report anomalies."""

from pyspark.sql import DataFrame, SparkSession

from trackside.jobs.backfill import backfill_anomalies
from trackside.jobs.pages import build_anomalies_page, export_page
from trackside.operators import anomaly_page, baselines, history
from trackside.session import new_work_dir
from trackside.sources.tables import get_input_path, open_table, read_input
from trackside.streaming import detector
from trackside.streaming.runner import wait_for


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stop_updates")


def _run_scoring_stream(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    source_path = get_input_path(data_dir, "update_topic")
    wait_for(
        detector.start_anomaly_detector(
            spark, source_path, folder, f"{folder}/progress"
        )
    )
    return open_table(spark, folder, "trip_delay_anomalies").read()


def _baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.score_with_rolling_mean(
        _read_updates(spark, data_dir), "trip_id", "stop_id"
    )


def delay_anomaly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update topic through the detector into the anomaly table, and return that table."""
    return _run_scoring_stream(spark, data_dir, new_work_dir(spark, "detector")).drop(
        "ingest_ts"
    )


def delay_anomaly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored stop updates with the detector in one batch, and return the anomaly table."""
    return backfill_anomalies(
        _read_updates(spark, data_dir), new_work_dir(spark, "detector-backfill")
    ).drop("ingest_ts")


def anomaly_dashboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the anomaly page from the update topic. Return its ranking and write the other sections to ``folder/page``."""
    folder = folder or new_work_dir(spark, "dashboard")
    sections = build_anomalies_page(_run_scoring_stream(spark, data_dir, folder))
    ranking = sections.pop("ranking")
    export_page(sections, f"{folder}/page")
    return ranking


def route_history_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored stop updates, and return the detector's final state for each route."""
    checkpoint_dir = new_work_dir(spark, "route-histories")
    wait_for(
        detector.start_history_updater(
            spark, get_input_path(data_dir, "stop_updates"), checkpoint_dir
        )
    )
    return detector.read_histories(spark, checkpoint_dir)


def detector_warm_start_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize route histories from the stored stop updates, stream the update topic, and return the history audit."""
    folder = new_work_dir(spark, "warm-start")
    source_path = get_input_path(data_dir, "update_topic")
    detector.warm_start(_read_updates(spark, data_dir), f"{folder}/progress")
    wait_for(
        detector.start_history_audit(spark, source_path, folder, f"{folder}/progress")
    )
    return open_table(spark, folder, "history_audit", detector.HISTORY_AUDIT).read()


def usual_delay_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score delays from the update topic against per-stop baselines computed from the stored updates."""
    folder = new_work_dir(spark, "usual-delays")
    source_path = get_input_path(data_dir, "update_topic")
    wait_for(
        detector.start_usual_delay_scoring(
            _read_updates(spark, data_dir), source_path, folder, f"{folder}/progress"
        )
    )
    return open_table(
        spark, folder, "usual_delay_scores", detector.USUAL_DELAY_SCORES
    ).read()


def route_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop update with a summary of the route history that the detector would fit."""
    return history.summarize_histories(_read_updates(spark, data_dir))


def rolling_mean_delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stop update against a rolling mean forecast, as a cheap baseline for the detector."""
    return baselines.score_with_rolling_mean(_read_updates(spark, data_dir)).drop(
        "ingest_ts"
    )


def anomaly_top_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 stop updates with the largest rolling mean residuals, in descending order."""
    return anomaly_page.get_top_residuals(_baseline_scores(spark, data_dir)).drop(
        "ingest_ts"
    )


def anomaly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly page's summary metrics, based on rolling mean scores."""
    return anomaly_page.headline(
        anomaly_page.get_top_residuals(_baseline_scores(spark, data_dir))
    )


def anomalies_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomaly page's flagged events per route, based on rolling mean scores."""
    return anomaly_page.flagged_by_route(
        anomaly_page.get_top_residuals(_baseline_scores(spark, data_dir))
    )


def scored_event_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the anomaly page's formatted events, scored by rolling mean, and write the flagged ones to ``folder``."""
    sections = build_anomalies_page(_baseline_scores(spark, data_dir))
    export_page(
        {"flagged_events": sections["flagged_events"]},
        folder or new_work_dir(spark, "page"),
    )
    return sections["scored_events"]


def flagged_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly page's flagged events formatted for display, based on rolling mean scores."""
    return anomaly_page.flagged_events(
        anomaly_page.get_top_residuals(_baseline_scores(spark, data_dir))
    )


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per route that would be flagged at different sigma thresholds."""
    return baselines.sweep_thresholds(_read_updates(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each route's flagged events into episodes, so that one incident raises one alert."""
    return baselines.group_anomaly_episodes(_read_updates(spark, data_dir))
