"""Ingest jobs that decode raw vehicle and trip update records into flat tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trackside.operators.entities import (
    decode_records,
    get_rejected_records,
    stop_rows,
    vehicle_rows,
)
from trackside.schemas import QUARANTINE, UPDATE_TOPIC, VEHICLE_TOPIC
from trackside.session import cached
from trackside.sources.tables import open_table
from trackside.sources.topics import open_topic
from trackside.streaming.runner import start_job


def read_decoded_stream(
    spark: SparkSession, source: str, topic: str, *, whole_backlog: bool = False
) -> DataFrame:
    """Stream the topic at ``source`` from the beginning. Each record is decoded or tagged with a rejection reason."""
    return decode_records(
        open_topic(spark, source).stream(whole_backlog=whole_backlog), topic
    )


class JobOutput:
    """A job's output table in ``target``, plus a ``<table>_rejects`` table of rejected records and their raw bytes."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        name: str,
        schema: StructType | None = None,
    ):
        self.table = open_table(spark, target, name, schema)
        self.rejects = open_table(spark, target, f"{name}_rejects", QUARANTINE)
        self.table.create()
        self.rejects.create()

    def append(
        self, output_df: DataFrame, decoded_records: DataFrame, load_id: str
    ) -> None:
        """Append ``output_df`` and quarantine any rejects among the ``decoded_records`` it was derived from."""
        self.table.append(output_df, load_id)
        self.quarantine(decoded_records, load_id)

    def quarantine(self, decoded_records: DataFrame, load_id: str) -> None:
        """Append any rejected records in ``decoded_records`` to the rejects table."""
        if not (rejected := get_rejected_records(decoded_records)).isEmpty():
            self.rejects.append(rejected, load_id)


def _start_ingest(
    name: str,
    records: DataFrame,
    flatten: Callable[[DataFrame], DataFrame],
    output: JobOutput,
    progress: str,
    continuous: bool,
) -> StreamingQuery:
    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            output.append(flatten(batch), batch, load_id)

    return start_job(name, records, process_batch, progress, continuous=continuous)


def start_vehicle_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Append the vehicle positions from ``source`` to ``processed_vehicle`` in ``target``."""
    records = read_decoded_stream(spark, source, VEHICLE_TOPIC)
    output = JobOutput(spark, target, "processed_vehicle")
    return _start_ingest(
        "vehicle_ingest", records, vehicle_rows, output, progress, continuous
    )


def start_update_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Append one row per stop in the trip updates from ``source`` to ``processed_stop_updates`` in ``target``."""
    records = read_decoded_stream(spark, source, UPDATE_TOPIC)
    output = JobOutput(spark, target, "processed_stop_updates")
    return _start_ingest(
        "update_ingest", records, stop_rows, output, progress, continuous
    )
