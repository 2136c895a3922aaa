"""Streaming reads of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES_KEY = "spark.trackside.batchBytes"

_BATCH_BYTES_PER_CORE = 64 * 2**20
# By default, Spark silently ignores files that are more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "100000d"


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the per-source byte limit for a micro-batch. Jobs that read the whole backlog ignore it."""
    return int(
        spark.conf.get(BATCH_BYTES_KEY, None)
        or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def read_stream(
    spark: SparkSession, path: str, schema: StructType, *, whole_backlog: bool = False
) -> DataFrame:
    """Stream all Parquet files at or below ``path`` in size-limited micro-batches, with no ordering guarantee.

    With ``whole_backlog``, each micro-batch contains all unprocessed files, so that the job can sort their rows.
    """
    limit_options = (
        {} if whole_backlog else {"maxBytesPerTrigger": get_max_batch_bytes(spark)}
    )
    return (
        spark.readStream.schema(schema)
        .options(
            recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE, **limit_options
        )
        .parquet(path)
    )
