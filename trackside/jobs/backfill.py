"""Jobs that backfill the tracking and anomaly tables from the stored flat tables and quarantine invalid records."""

from pyspark.sql import DataFrame

from trackside.jobs.merges import board_summaries
from trackside.operators.board import summarize_current_stops, summarize_stops
from trackside.operators.detector import detect_anomalies
from trackside.operators.entities import decode_records, get_rejected_records
from trackside.operators.tracking import track_stored_trips
from trackside.schemas import OUTPUT_TABLES, QUARANTINE, UPDATE_TOPIC, VEHICLE_TOPIC
from trackside.sources.tables import ParquetTable

# Backfills use a fixed load ID, so each one overwrites the previous backfill without affecting streaming loads.
_BACKFILL = "backfill"


def _backfill(df: DataFrame, target: str, table_name: str) -> DataFrame:
    table = ParquetTable(
        df.sparkSession, f"{target}/{table_name}", OUTPUT_TABLES[table_name]
    )
    table.replace(df, _BACKFILL)
    return table.read()


def backfill_tracking(
    positions_df: DataFrame, updates_df: DataFrame, target: str
) -> DataFrame:
    """Write all matched position/update pairs to ``trip_tracking`` under ``target`` and return the table."""
    return _backfill(
        track_stored_trips(positions_df, updates_df), target, "trip_tracking"
    )


def backfill_board(positions_df: DataFrame, updates_df: DataFrame, target: str) -> None:
    """Merge stop summaries into ``board_summaries`` under ``target`` without building all position/update pairs."""
    board_summaries(positions_df.sparkSession, target).merge(
        summarize_stops(summarize_current_stops(positions_df, updates_df), updates_df)
    )


def backfill_anomalies(updates_df: DataFrame, target: str) -> DataFrame:
    """Write the score of every stop update to ``trip_delay_anomalies`` under ``target`` and return the table."""
    return _backfill(detect_anomalies(updates_df), target, "trip_delay_anomalies")


def quarantine_records(
    vehicle_records_df: DataFrame, update_records_df: DataFrame, target: str
) -> DataFrame:
    """Append new rejected records from both topics to ``quarantine`` under ``target`` and return the table."""
    table = ParquetTable(
        vehicle_records_df.sparkSession, f"{target}/quarantine", QUARANTINE
    )
    rejected_df = get_rejected_records(
        decode_records(vehicle_records_df, VEHICLE_TOPIC)
    ).union(get_rejected_records(decode_records(update_records_df, UPDATE_TOPIC)))
    table.append(
        rejected_df.join(table.read(), ["topic", "record_id"], "anti"),
        table.next_load(),
    )
    return table.read()
