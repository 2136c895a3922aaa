"""Storage for previously seen positions and updates, partitioned so a micro-batch reads only nearby time ranges."""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trackside.functions.times import DAY, period_number
from trackside.operators.tracking import (
    DELAY_COLUMNS,
    MATCH_KEY,
    MATCH_WINDOW_SECONDS,
    POSITION_DETAIL_COLUMNS,
)
from trackside.schemas import (
    RECORD_ORDER,
    STOP_UPDATES,
    VEHICLE_POSITIONS,
    struct,
    select_fields,
)
from trackside.sources.files import Folder, read_parquet

# Positions and stop updates share one table so that a single write stores both.
POSITIONS_AND_UPDATES = struct(
    select_fields(
        VEHICLE_POSITIONS, *RECORD_ORDER, *MATCH_KEY, *POSITION_DETAIL_COLUMNS
    ),
    select_fields(STOP_UPDATES, "stop_index", *DELAY_COLUMNS),
)

_log = logging.getLogger(__name__)


def split_positions_and_updates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``POSITIONS_AND_UPDATES`` DataFrame into positions and stop updates."""
    return df.filter(F.col("stop_index").isNull()), df.filter(
        F.col("stop_index").isNotNull()
    )


def _ingest_day() -> Column:
    return period_number("ingest_ts", DAY).alias("day")


def get_daily_time_ranges(df: DataFrame) -> list[Row]:
    """Return the ``first`` and ``last`` ingest time, in Unix seconds, per ``day`` and row type (``is_position``)."""
    ingest_seconds = F.unix_seconds("ingest_ts")
    is_position = F.col("stop_index").isNull().alias("is_position")
    return (
        df.groupBy(_ingest_day(), is_position)
        .agg(F.min(ingest_seconds).alias("first"), F.max(ingest_seconds).alias("last"))
        .collect()
    )


class SeenRowStore:
    """Stores each load once, partitioned by day, in directories whose names encode the load's time range.

    Methods take the current load's time ranges (from ``get_daily_time_ranges``) and its ID, and ignore any data left
    by a previous attempt at that load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def is_empty(self) -> bool:
        """Return whether the store has no day partitions."""
        return not self._days()

    def near(self, time_ranges: list[Row], load_id: str) -> DataFrame:
        """Read rows from previous loads, including at least all those within ten minutes of ``time_ranges``."""
        windows = [
            (row.first - MATCH_WINDOW_SECONDS, row.last + MATCH_WINDOW_SECONDS)
            for row in time_ranges
        ]
        days = {bound // DAY for window in windows for bound in window} | {
            row.day for row in time_ranges
        }
        stored_loads = (
            entry for day in days & self._days() for entry in self._loads(day, load_id)
        )
        paths = [
            path
            for first, last, path in stored_loads
            if any(first <= end and start <= last for start, end in windows)
        ]
        min_ingest_ts = F.timestamp_seconds(
            F.lit(min((start for start, _ in windows), default=0))
        )
        return read_parquet(self._spark, paths, POSITIONS_AND_UPDATES).filter(
            F.col("ingest_ts") >= min_ingest_ts
        )

    def add(self, df: DataFrame, time_ranges: list[Row], load_id: str) -> None:
        """Write the current load's rows to the store."""
        if not time_ranges:
            return
        for day in {row.day for row in time_ranges} - self._days():
            self._day_folder(day).create()
        partition_value = f"{min(row.first for row in time_ranges)}_{max(row.last for row in time_ranges)}_{load_id}"
        output_df = df.select(
            *POSITIONS_AND_UPDATES.names,
            _ingest_day(),
            F.lit(partition_value).alias("load"),
        )
        self._folder.write(
            output_df.hint("rebalance", "day"),
            "day",
            "load",
            partitionOverwriteMode="dynamic",
        )

    def forget(self, time_ranges: list[Row], load_id: str, lateness: int) -> None:
        """Evict day partitions that can no longer match, and warn if any time range starts before the watermark.

        The watermark is the latest stored ingest time of the slower topic minus ``lateness`` seconds.
        """
        high_water_marks = {}
        for day in sorted(self._days(), reverse=True):
            if len(high_water_marks) < 2:
                day_df = read_parquet(
                    self._spark,
                    [path for *_, path in self._loads(day, load_id)],
                    POSITIONS_AND_UPDATES,
                )
                high_water_marks = {
                    row.is_position: row.last for row in get_daily_time_ranges(day_df)
                } | high_water_marks
        if len(high_water_marks) < 2:
            return
        watermark = min(high_water_marks.values()) - lateness
        if any(row.first < watermark for row in time_ranges):
            _log.warning(
                "records came over %d seconds late; their partners may have been forgotten",
                lateness,
            )
        for day in self._days():
            if (day + 1) * DAY + MATCH_WINDOW_SECONDS <= watermark:
                self._day_folder(day).discard()

    def _loads(self, day: int, current_load_id: str) -> list[tuple[int, int, str]]:
        """Return the first and last Unix second and the path of each previous load in a day partition."""
        folder = self._day_folder(day)
        partitions = (
            (*name.removeprefix("load=").split("_", 2), f"{folder.path}/{name}")
            for name in folder.names("load=")
        )
        return [
            (int(first), int(last), path)
            for first, last, load_id, path in partitions
            if load_id != current_load_id
        ]

    def _days(self) -> set[int]:
        return {int(name.removeprefix("day=")) for name in self._folder.names("day=")}

    def _day_folder(self, day: int) -> Folder:
        return self._folder / f"day={day}"
