"""Process a stream in arrival order, regardless of how its files are split or when they were written.

Each micro-batch reads the whole backlog, sorts it and writes it to staging files. A manifest groups consecutive files
into steps of bounded size, which the job processes and commits one at a time. Results are therefore independent of the
step size and of the order of the log. A row is out of order only if it arrives after later rows have been processed,
and such rows are recorded.
"""

import json
import logging
from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.schemas import INSTANT, LONG, STOP_ORDER, TEXT, TOPIC_PAYLOADS, struct
from trackside.sources.files import Folder, write_noop, read_parquet
from trackside.sources.tables import ParquetTable
from trackside.sources.versioned import VersionedTable
from trackside.streaming.runner import start_job

STEP_ROWS_KEY = "spark.trackside.stepRows"

_MAX_ROWS_PER_FILE = 1_000_000
_OUT_OF_ORDER = struct(topic=TEXT, record_id=LONG, ingest_ts=INSTANT)

_log = logging.getLogger(__name__)


def open_out_of_order_table(spark: SparkSession, progress: str) -> ParquetTable:
    """Open the table in ``progress`` of rows that the job processed after later rows of the same topic."""
    return ParquetTable(spark, f"{progress}/out_of_order", _OUT_OF_ORDER)


def _write_with_time_ranges(
    df: DataFrame, folder: Folder, **options: object
) -> list[Row]:
    """Write ``df`` and return each topic's min and max ingest time in Unix microseconds, observed during the write."""
    topic, topic_names = (
        (F.col("topic"), TOPIC_PAYLOADS) if "topic" in df.columns else (F.lit(""), [""])
    )
    times = {
        name: F.when(topic == name, F.unix_micros("ingest_ts")) for name in topic_names
    }
    time_ranges = (
        F.struct(F.lit(name), F.min(time).alias("first"), F.max(time))
        for name, time in times.items()
    )
    observation = Observation()
    folder.write(
        df.observe(observation, F.array(*time_ranges).alias("spans")), **options
    )
    return [
        time_range
        for time_range in observation.get["spans"]
        if time_range.first is not None
    ]


def _record_out_of_order_rows(
    df: DataFrame,
    time_ranges: list[Row],
    reached: dict[str, int],
    progress: str,
    load_id: str,
) -> dict[str, int]:
    """Record the rows older than their topic's high-water mark in ``reached``, and return the updated marks.

    High-water marks are in Unix microseconds. ``df`` is scanned only if ``time_ranges`` shows that it has late rows.
    """
    if "topic" not in df.columns:
        df = df.withColumn("topic", F.lit(""))
    ingest_micros = F.unix_micros("ingest_ts")
    if late_topics := [
        topic for topic, first, _ in time_ranges if first < reached.get(topic, first)
    ]:
        is_late = F.coalesce(
            *(
                F.when(F.col("topic") == topic, ingest_micros < reached[topic])
                for topic in late_topics
            )
        )
        table = open_out_of_order_table(df.sparkSession, progress)
        table.append(df.filter(is_late), load_id)
        _log.warning(
            "%d rows came out of order; see %s/out_of_order",
            table.read([load_id]).count(),
            progress,
        )
    return reached | {
        topic: max(last, reached.get(topic, last)) for topic, _, last in time_ranges
    }


def _sort_into_steps(
    df: DataFrame, folder: Folder
) -> tuple[list[tuple[str, ...]], list[Row]]:
    spark = df.sparkSession
    rows_per_step = int(
        spark.conf.get(STEP_ROWS_KEY, None)
        or _MAX_ROWS_PER_FILE * spark.sparkContext.defaultParallelism
    )
    rows_per_file = min(rows_per_step, _MAX_ROWS_PER_FILE)
    sort_cols = [name for name in STOP_ORDER if name in df.columns]
    # Break ties by input partition ID, so that even duplicates of one row can be sorted across several tasks.
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*sort_cols, "_origin")
        .drop("_origin")
    )
    time_ranges = _write_with_time_ranges(
        sorted_df, folder, maxRecordsPerFile=rows_per_file
    )
    return (
        list(batched(folder.data_files(), rows_per_step // rows_per_file)),
        time_ranges,
    )


def start_ordered_job(
    name: str,
    backlog: DataFrame,
    process_step: Callable[[DataFrame, str], None],
    progress: str,
    state: VersionedTable,
    **options: object,
) -> StreamingQuery:
    """Like ``start_job``, but split each micro-batch into ordered steps and call ``process_step`` on each.

    ``backlog`` must deliver all unprocessed rows in each micro-batch. Rows within a step are unordered. The job must
    write ``state`` last, because that write commits the step. A stream that combines the vehicle and update topics
    must have the topic name in a ``topic`` column.
    """
    spark = backlog.sparkSession
    folder = Folder(spark, f"{progress}/backlog")

    def process_batch(df: DataFrame, load_id: str) -> None:
        batch_id = int(load_id.rpartition("-")[2])
        staging = folder / str(batch_id)
        manifest = folder / f"{batch_id}.json"
        previous_manifest = folder / f"{batch_id - 1}.json"
        if manifest.exists():
            write_noop(df)
        else:
            steps, time_ranges = _sort_into_steps(df, staging)
            high_water_marks = (
                json.loads(previous_manifest.read_text())["reached"]
                if previous_manifest.exists()
                else {}
            )
            staged_df = read_parquet(df.sparkSession, [staging.path], df.schema)
            high_water_marks = _record_out_of_order_rows(
                staged_df, time_ranges, high_water_marks, progress, load_id
            )
            manifest.write_text(
                json.dumps({"steps": steps, "reached": high_water_marks})
            )
        steps = {
            f"{load_id}-{index}": file_names
            for index, file_names in enumerate(
                json.loads(manifest.read_text())["steps"]
            )
        }
        step_ids = list(steps)
        last_committed = state.last_load()
        for step_id in step_ids[
            step_ids.index(last_committed) + 1 if last_committed in steps else 0 :
        ]:
            process_step(
                read_parquet(
                    df.sparkSession,
                    [f"{staging.path}/{name}" for name in steps[step_id]],
                    df.schema,
                ),
                step_id,
            )
        staging.discard()
        previous_manifest.discard()

    return start_job(name, backlog, process_batch, progress, **options)
