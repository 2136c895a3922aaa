"""Compaction of the small load folders written by streaming jobs into one folder per day."""

import re
from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from trackside.schemas import LONG, OUTPUT_TABLES, TEXT, struct
from trackside.sources.files import Folder, create_empty_df, read_parquet
from trackside.sources.tables import ParquetTable

_DATE_PREFIX_PATTERN = re.compile(r"\d{4}-\d\d-\d\d")
_TOTALS_SCHEMA = struct(
    table_name=TEXT,
    batch_date=DateType(),
    trip_id=TEXT,
    **dict.fromkeys(("row_count", "sequence_sum", "delay_sum", "batches_merged"), LONG),
)


def _get_load_date(table: ParquetTable, load_id: str) -> str:
    """Return the date prefix of ``load_id``, falling back to the UTC modification date of its folder."""
    date_match = _DATE_PREFIX_PATTERN.match(load_id)
    return (
        date_match[0]
        if date_match
        else table.load_folder(load_id).modified().date().isoformat()
    )


def _count_and_checksum() -> tuple[Column, Column]:
    """Return aggregates for the row count and an order-independent checksum of all values, including duplicates."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
    return F.count("*").alias("rows"), F.zeroifnull(F.sum(row_hash)).alias("checksum")


def _compact_day(table: ParquetTable, day: str, load_ids: list[str]) -> None:
    existing_df = table.read_day(day)
    new_df = table.read(load_ids)
    folder = table.new_day_folder(day)
    day_df = existing_df.union(new_df)
    folder.write(day_df.hint("rebalance"))

    load_col = F.regexp_extract("_metadata.file_path", "/load=([^/]+)/[^/]+$", 1).alias(
        "load"
    )
    load_audits = new_df.groupBy(load_col).agg(*_count_and_checksum()).collect()
    audits = [existing_df.agg(*_count_and_checksum()).first(), *load_audits]
    expected = sum(audit.rows for audit in audits), sum(
        int(audit.checksum) for audit in audits
    )
    if (
        tuple(
            read_parquet(day_df.sparkSession, [folder.path], day_df.schema)
            .agg(*_count_and_checksum())
            .first()
        )
        != expected
    ):
        raise OSError(
            f"{folder.path} does not hold the rows of its batches, which stay in use"
        )
    row_counts = dict.fromkeys(load_ids, 0) | {
        audit.load: audit.rows for audit in load_audits
    }
    table.commit_day(folder, {**table.days().get(day, {}), **row_counts})


def compact_table(table: ParquetTable) -> None:
    """Compact each day's completed loads, including empty ones, with that day's previously compacted data.

    The compacted folder atomically replaces its loads once its row count and checksum are validated. Concurrent writes
    are safe, and days without new loads are skipped. Only one compaction may run at a time.
    """
    loads_by_day = defaultdict(list)
    for load_id in table.loads():
        loads_by_day[_get_load_date(table, load_id)].append(load_id)
    for day, load_ids in sorted(loads_by_day.items()):
        _compact_day(table, day, load_ids)


def compact_output_tables(spark: SparkSession, target: str) -> list[Folder]:
    """Compact the four output tables under ``target`` and return their superseded folders.

    These are left on disk, since other processes wrote them and running queries may still be reading them.
    """
    tables = [
        ParquetTable(spark, f"{target}/{name}", schema)
        for name, schema in OUTPUT_TABLES.items()
    ]
    for table in tables:
        compact_table(table)
    return [folder for table in tables for folder in table.superseded()]


def compute_compacted_totals(spark: SparkSession, target: str) -> DataFrame:
    """Return row counts, sequence and delay sums, and daily batch counts per output table, compacted day and trip."""
    totals_df = create_empty_df(spark, _TOTALS_SCHEMA)
    for name, schema in OUTPUT_TABLES.items():
        table = ParquetTable(spark, f"{target}/{name}", schema)
        sequence_col = next(
            column for column in schema.names if column.endswith("stop_sequence")
        )
        delay_col = (
            F.col("arrival_delay")
            if "arrival_delay" in schema.names
            else F.lit(None).cast("int")
        )
        for day, row_counts in table.days().items():
            batch_count = F.lit(sum(row_count > 0 for row_count in row_counts.values()))
            by_trip = table.read_day(day).groupBy(
                F.lit(name), F.lit(date.fromisoformat(day)), "trip_id"
            )
            totals_df = totals_df.union(
                by_trip.agg(
                    F.count("*"), F.sum(sequence_col), F.sum(delay_col), batch_count
                )
            )
    return totals_df
