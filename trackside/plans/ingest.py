"""Queries that decode, flatten, validate and encode entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.jobs.backfill import quarantine_records
from trackside.operators import entities
from trackside.session import new_work_dir
from trackside.sources.tables import get_input_path, open_table, read_input
from trackside.sources.topics import FileTopic
from trackside.streaming.ingest import start_update_ingest, start_vehicle_ingest
from trackside.streaming.runner import wait_for


def vehicle_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vehicle topic into the flat vehicle table, and return that table."""
    folder = new_work_dir(spark, "vehicle-ingest")
    wait_for(
        start_vehicle_ingest(
            spark,
            get_input_path(data_dir, "vehicle_topic"),
            folder,
            f"{folder}/progress",
        )
    )
    return open_table(spark, folder, "processed_vehicle").read()


def stop_update_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update topic into the flat table of per-stop predictions, and return that table."""
    folder = new_work_dir(spark, "update-ingest")
    wait_for(
        start_update_ingest(
            spark,
            get_input_path(data_dir, "update_topic"),
            folder,
            f"{folder}/progress",
        )
    )
    return open_table(spark, folder, "processed_stop_updates").read()


def topic_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records from both topics that cannot be ingested, and return them with the rejection reason."""
    vehicles = read_input(spark, data_dir, "vehicle_topic")
    updates = read_input(spark, data_dir, "update_topic")
    return quarantine_records(vehicles, updates, new_work_dir(spark, "quarantine"))


def latin1_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each update record through Latin-1 for text-only transport, returning the text and restored bytes."""
    with_text = read_input(spark, data_dir, "update_topic").withColumn(
        "value_text", entities.bytes_to_text("value")
    )
    return with_text.select(
        "record_id",
        "value_text",
        F.length("value_text").alias("characters"),
        entities.text_to_bytes("value_text").alias("restored"),
    )


def entity_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the stored entities, publish them to a topic for replay, and return the topic's records."""
    topic = FileTopic(spark, new_work_dir(spark, "replayed-entities"))
    topic.publish(
        entities.encode_records(read_input(spark, data_dir, "feed_entities")), "history"
    )
    return topic.read()


def entity_stop_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flat stop table from already decoded entities."""
    return entities.stop_rows(read_input(spark, data_dir, "feed_entities")).drop(
        "ingest_ts"
    )


def entity_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored entities against the feed format rules, write the violations to a table, and return it."""
    violations = entities.rule_violations(read_input(spark, data_dir, "feed_entities"))
    table = open_table(
        spark, new_work_dir(spark, "validation"), "rule_violations", violations.schema
    )
    table.append(violations, "stored-entities")
    return table.read()


def delay_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed stop's arrival delay, forward-filling missing values from earlier stops in the same update."""
    return entities.forward_fill_delays(read_input(spark, data_dir, "feed_entities"))
