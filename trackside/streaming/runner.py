"""Helpers for starting streaming jobs and awaiting their termination."""

import logging
import zlib
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackside.session import SHUFFLE_PARTITIONS_KEY, configured, get_parallelism
from trackside.sources.files import Folder, write_noop
from trackside.sources.merging import MergeOnReadTable
from trackside.sources.versioned import VersionedTable

# Default trigger interval: how often a continuously running job reads new input and checkpoints.
PROGRESS_SECONDS = 10

_STREAMING_CONFIG_PREFIX = "spark.sql.streaming."
_STREAMING_CLASS_PREFIX = "org.apache.spark.sql.execution.streaming."
_ROCKSDB_PROVIDER = f"{_STREAMING_CLASS_PREFIX}state.RocksDBStateStoreProvider"
_FS_CHECKPOINT_MANAGER = (
    f"{_STREAMING_CLASS_PREFIX}checkpointing.FileSystemBasedCheckpointFileManager"
)

_log = logging.getLogger(__name__)


class JobsFailedError(RuntimeError):
    """Raised when one or more streaming jobs fail. ``failures`` maps each failed job's name to its exception."""

    def __init__(self, failures: dict[str, StreamingQueryException]):
        super().__init__(f"failed: {', '.join(failures)}")
        self.failures = failures


def _get_default_settings(spark: SparkSession, progress: str) -> dict[str, object]:
    """Return the Spark settings to start a job with. Streaming settings already set on the session take precedence."""
    # No job emits rows when the watermark advances, so state eviction can wait for the next batch with data.
    defaults = {
        "noDataMicroBatches.enabled": "false",
        "stateStore.providerClass": _ROCKSDB_PROVIDER,
    }
    if (
        spark.conf.get(
            f"{_STREAMING_CONFIG_PREFIX}stateStore.providerClass", _ROCKSDB_PROVIDER
        )
        == _ROCKSDB_PROVIDER
    ):
        # Checkpoint only changes, skip the lookup before each write, and keep join state in one store instead of four.
        defaults["stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
        defaults["stateStore.rocksdb.trackTotalNumberOfRows"] = "false"
        defaults["join.stateFormatVersion"] = "3"
    if Folder(spark, progress).is_mounted():
        # A mounted file system already has atomic renames and checksums. Spark's defaults fork processes for each file.
        defaults["checkpointFileManagerClass"] = _FS_CHECKPOINT_MANAGER
        defaults["checkpoint.fileChecksum.enabled"] = "false"
    settings = {
        _STREAMING_CONFIG_PREFIX
        + key: spark.conf.get(_STREAMING_CONFIG_PREFIX + key, value)
        for key, value in defaults.items()
    }
    return {**settings, SHUFFLE_PARTITIONS_KEY: get_parallelism(spark)}


def start_job(
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    progress: str,
    *,
    continuous: bool = False,
    every_seconds: int = PROGRESS_SECONDS,
    mode: str = "append",
    state: VersionedTable | MergeOnReadTable | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, load_id)`` for each micro-batch.

    The query stops after processing the available input, or runs indefinitely if ``continuous`` is set.

    ``load_id`` identifies the batch. It is stable when the batch is replayed after a restart and unique across jobs
    with different checkpoint directories (``progress``), so tables can skip or overwrite a replayed batch. A job with
    a ``state`` table must write it last, because a batch already committed to that table is not reprocessed.
    """
    spark = stream.sparkSession
    query_id_future = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{query_id_future.result()}-{batch_id}"
        if state is not None and state.last_load() == load_id:
            write_noop(batch_df)
        else:
            batch_handler(batch_df, load_id)

    writer = (
        stream.writeStream.queryName(f"{name}@{zlib.crc32(progress.encode()):08x}")
        .outputMode(mode)
        .option("checkpointLocation", progress)
        .trigger(
            **(
                {"processingTime": f"{every_seconds} seconds"}
                if continuous
                else {"availableNow": True}
            )
        )
        .foreachBatch(process_batch)
    )
    with configured(spark, _get_default_settings(spark, progress)):
        query = writer.start()
    query_id_future.set_result(query.id)
    return query


def wait_for(
    *queries: StreamingQuery, after_batch: Callable[[str], None] | None = None
) -> None:
    """Wait for all queries to terminate, or stop them all on an interrupt.

    A failure is logged immediately, leaves the other queries running, and is raised once they have terminated too.
    ``after_batch`` is called with a job's name within a second of that job completing a micro-batch.
    """
    failures = {}

    def await_query(query: StreamingQuery) -> None:
        name = query.name.partition("@")[0]
        last_reported = None
        try:
            while not query.awaitTermination(1):
                progress = after_batch and query.lastProgress
                if (
                    progress
                    and (batch_key := (progress.batchId, progress.numInputRows))
                    != last_reported
                ):
                    after_batch(name)
                    last_reported = batch_key
        except StreamingQueryException as error:
            _log.error("%s failed: %s", query.name, error)
            failures[name] = error

    with ThreadPoolExecutor(len(queries)) as pool:
        try:
            list(pool.map(await_query, queries))
        finally:
            for query in queries:
                query.stop()
    if failures:
        raise JobsFailedError(failures) from next(iter(failures.values()))
