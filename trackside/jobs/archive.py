"""Daily archiving of the stop updates table."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import DAY, seconds, utc_date
from trackside.session import materialize
from trackside.sources.files import Folder


def _filter_by_dates(updates_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    if not dates:
        return updates_df
    first_day, last_day = (
        F.lit(datetime.combine(day, time(), UTC)) for day in (min(dates), max(dates))
    )
    # The range filter is redundant with the date list, but enables predicate pushdown and data skipping.
    in_range = F.col("ingest_ts").between(first_day, last_day + seconds(DAY))
    return updates_df.filter(in_range & F.col("ingest_date").isin(*dates))


def archive_by_day(
    updates_df: DataFrame, path: str, dates: Sequence[date] = ()
) -> DataFrame:
    """Write deduplicated stop updates for the UTC ``dates`` (default: all) to ``path``, partitioned by date.

    Only partitions with input rows are overwritten. Returns one audit row for each of them, and raises ``OSError``
    if a partition's row count differs from the distinct input count for that date.
    """
    spark = updates_df.sparkSession
    input_df = _filter_by_dates(
        updates_df.withColumn("ingest_date", utc_date("ingest_ts")), dates
    )
    Folder(spark, path).create()
    # Rebalance so that each partition's file count depends on its size rather than on the number of tasks.
    writer = (
        input_df.distinct()
        .hint("rebalance", "ingest_date")
        .write.partitionBy("ingest_date")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    archived_df = _filter_by_dates(
        spark.read.schema(input_df.schema).parquet(path), dates
    )

    expected_df = input_df.groupBy("ingest_date").agg(
        F.count("*").alias("rows_read"),
        F.count_distinct("record_id", "stop_index").alias("rows_expected"),
    )
    actual_df = archived_df.groupBy("ingest_date").agg(
        F.count("*").alias("rows_written"),
        F.count_distinct("record_id").alias("records"),
        F.sum("arrival_delay").alias("delay_sum"),
    )
    audit_df = materialize(expected_df.join(actual_df, "ingest_date", "left"))
    if mismatch := audit_df.filter(
        ~F.col("rows_written").eqNullSafe(F.col("rows_expected"))
    ).first():
        raise OSError(
            f"the archive at {path} does not match its input: {mismatch.asDict()}"
        )
    return audit_df.drop("rows_expected")
