"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by route or trip sorts each key in a single task. A ``Timeline`` first samples the rows and splits
every key that is too large for one task into consecutive ranges, called slices. Windows then run per slice, with state
carried over from the preceding slices. The sample affects only performance; results match those of a plain window.

For large tables, the number of window tasks scales with the row count. This keeps the rows sorted per task from growing
with the table, even if the session has few shuffle partitions.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from copy import copy
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from trackside.schemas import INSTANT
from trackside.session import SHUFFLE_PARTITIONS_KEY, materialize

MIN_SLICE_ROWS_CONF = "spark.trackside.minSliceRows"
TASK_ROWS_CONF = "spark.trackside.taskRows"

_DEFAULT_MIN_SLICE_ROWS = 25_000
_DEFAULT_TASK_ROWS = 250_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
# Caps the size of the collected sample and of all per-slice state, regardless of input size.
_MAX_SLICES = 16_384
_SLICE_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding the current row. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _last(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null preceding value, or null if there is none."""
    return RunningAggregate(value, _last, F.coalesce)


def max_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum preceding value, or null if there is none."""
    return RunningAggregate(value, F.max, F.greatest)


def sum_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of the preceding values, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda slice_sum, carried_sum: F.zeroifnull(slice_sum)
        + F.zeroifnull(carried_sum),
    )


class Timeline:
    """Skew-resistant window operations, partitioned by key and ordered by non-null integer or timestamp columns.

    The constructor counts and samples ``df``, so pass a DataFrame that is cheap to compute. The timeline then works on
    any DataFrame with the key and order columns, shuffles it once, and stays balanced for any subset or aggregation of
    the sampled DataFrame.

    With ``distinct``, rows with equal key and order values are treated as duplicates and count once. Deduplication runs
    after the sort, so it needs no extra shuffle. It runs before the sort only if the sample shows that one row has
    enough duplicates to overload a task, as reported by ``has_heavy_ties``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        numeric_order_cols = (
            F.unix_micros(name) if df.schema[name].dataType == INSTANT else F.col(name)
            for name in order
        )
        self._point = [F.xxhash64(*keys), *numeric_order_cols]
        points = df.select(*self._point)
        count = points.count()
        self._tasks = _num_sort_tasks(df.sparkSession, count)
        sample, step = _sample(points, count, self._tasks)
        # Slice boundaries: the (key hash, *order) points at which a hot key's next slice starts.
        self._cuts = sorted(
            {
                boundary
                for _, points in groupby(sample, itemgetter(0))
                for boundary in [*points][step:-step:step]
            }
        )
        self._group = self._dealt_by = (
            [*keys, _SLICE_COLUMN] if self._cuts else self._keys
        )
        self.has_heavy_ties = max(Counter(sample).values(), default=0) > step

    def subdivided(
        self, df: DataFrame, *keys: str, own_shuffle: bool = False
    ) -> "Timeline":
        """Return a timeline over the same ``df``, additionally partitioned by ``keys``.

        If there are no hot keys, both timelines share one sample and one shuffle. With ``own_shuffle`` they share only
        the sample, so that no task has to run both sorts.
        """
        if self._cuts:
            return Timeline(df, [*self._keys, *keys], self._order)
        child = copy(self)
        child._keys = child._group = [*self._keys, *keys]
        if own_shuffle:
            child._dealt_by = child._keys
        return child

    def scan(
        self,
        df: DataFrame,
        *,
        distinct: bool = False,
        reverse: bool = False,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add one column per running aggregate. With ``reverse``, aggregate over the following rows instead."""
        return self._scan(self._placed(df, distinct), aggregates, reverse).drop(
            _SLICE_COLUMN
        )

    def stretches(
        self,
        df: DataFrame,
        value: Column,
        is_boundary: Callable[[Column, Column], Column],
        *,
        distinct: bool = False,
    ) -> DataFrame:
        """Sessionize each key's rows into segments of consecutive rows, numbered from 1 in the ``stretch`` column.

        A new segment starts where ``is_boundary(previous value, value)`` is true. ``value`` must not be null.
        On a segment's first row, ``offset`` is the number of preceding rows for the key. On other rows it is null.
        """
        start_flag = F.col("_begins")
        offset = F.col("offset")
        with_previous = self._scan(
            self._placed(df, distinct), {"_before": last_before(value)}
        )
        flagged = with_previous.withColumn(
            "_begins", F.when(is_boundary(F.col("_before"), value), 1).otherwise(0)
        ).drop("_before")
        with_counts = self._scan(
            flagged, {"stretch": sum_before(start_flag), "offset": sum_before(F.lit(1))}
        )
        segment_cols = {
            "stretch": F.col("stretch") + start_flag + 1,
            "offset": F.when((start_flag == 1) | (offset == 0), offset),
        }
        return with_counts.withColumns(segment_cols).drop("_begins", _SLICE_COLUMN)

    def trailing(
        self, df: DataFrame, lookback: int, *, distinct: bool = False
    ) -> tuple[DataFrame, WindowSpec]:
        """Return the rows and a window spec in which each row can access at least its ``lookback`` preceding rows.

        Each slice is prefixed with copies of the preceding rows, which have ``is_own`` set to false. Filter on that
        column after applying the window.
        """
        sliced = self._placed(
            df.withColumn("is_own", F.lit(True)), distinct, lookback=lookback
        )
        return self._dealt(sliced), self._window(self._group)

    def newest(self, df: DataFrame, count: int) -> DataFrame:
        """Return the latest ``count`` distinct rows per key. Limits of up to 1,000 are applied before the shuffle."""
        return self._tails(
            df.distinct() if self.has_heavy_ties else df, self._keys, count
        )

    def grouped(self, scanned: DataFrame, *columns: str) -> GroupedData:
        """Group scanned rows by key and ``columns``, with the same parallelism as the scan. Each group must be small."""
        group_cols = [*self._keys, *columns]
        return (self._dealt(scanned, group_cols) if self._cuts else scanned).groupBy(
            *group_cols
        )

    def _window(
        self,
        partition_cols: Sequence[str],
        reverse: bool = False,
        order: Sequence[str] = (),
    ) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if reverse else F.asc, order or self._order)
        )

    def _dealt(self, df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
        """Repartition to the task count, if set. Spark skips the shuffle if ``df`` is already partitioned that way."""
        return (
            df.repartition(self._tasks, *(partition_cols or self._dealt_by))
            if self._tasks
            else df
        )

    def _tails(
        self, df: DataFrame, partition_cols: Sequence[str], count: int
    ) -> DataFrame:
        ranked = df.withColumn(
            "_age", F.dense_rank().over(self._window(partition_cols, reverse=True))
        )
        return ranked.filter(F.col("_age") <= count).drop("_age").distinct()

    def _placed(self, df: DataFrame, distinct: bool, lookback: int = 0) -> DataFrame:
        if distinct and self.has_heavy_ties:
            df, distinct = df.distinct(), False
        if self._cuts:
            df = df.withColumn(_SLICE_COLUMN, self._slice())
            if lookback:
                df = df.unionByName(self._lead_ins(df, lookback))
        if distinct:
            window = self._window(self._group)
            is_first_copy = F.rank().over(window) == F.row_number().over(window)
            flagged = self._dealt(df).withColumn("_is_first_copy", is_first_copy)
            df = flagged.filter("_is_first_copy").drop("_is_first_copy")
        return df

    def _is_hot(self) -> Column:
        # Here and in _slice, a string sends thousands of numbers to the JVM in one call instead of one call per literal.
        keys = ", ".join(f"`{key}`" for key in self._keys)
        hashes = ", ".join(
            f"{key_hash}L" for key_hash, _ in groupby(self._cuts, itemgetter(0))
        )
        return F.expr(f"xxhash64({keys}) IN ({hashes})")

    def _slice(self) -> Column:
        """Binary-search for the slice index: the number of boundaries at or before the row. Null unless the key is hot."""
        boundaries = F.from_json(F.lit(json.dumps(self._cuts)), "array<array<long>>")
        strides = F.lit(
            [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, index + stride - 1) <= F.array(*self._point),
                index + stride,
            ).otherwise(index)

        return F.when(self._is_hot(), F.aggregate(strides, F.lit(0), advance))

    def _lead_ins(self, df: DataFrame, lookback: int) -> DataFrame:
        """Copy the last rows of each slice into every slice that starts within ``lookback`` rows of them."""
        slice_index = F.col(_SLICE_COLUMN)
        key_window = self._window(self._keys)
        return (
            self._tails(df.filter(self._is_hot()), self._group, lookback)
            .withColumn(
                "_opens",
                F.when(slice_index != F.lag(slice_index).over(key_window), slice_index),
            )
            .withColumn(
                "_opening",
                F.collect_list("_opens").over(key_window.rowsBetween(1, lookback)),
            )
            .withColumns({_SLICE_COLUMN: F.explode("_opening"), "is_own": F.lit(False)})
            .drop("_opens", "_opening")
        )

    def _scan(
        self,
        df: DataFrame,
        aggregates: dict[str, RunningAggregate],
        reverse: bool = False,
    ) -> DataFrame:
        if self._cuts:
            # Sliced rows are read twice, so without materializing, each chained scan would double the query plan.
            df = materialize(df)
        slice_window = self._window(self._group, reverse).rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_cols = {
            name: agg.aggregate(agg.value).over(slice_window)
            for name, agg in aggregates.items()
        }
        scanned = self._dealt(df).withColumns(running_cols)
        carried = dict.fromkeys(aggregates, F.lit(None))
        if self._cuts:
            prefix_aggregates = F.broadcast(self._carried(df, aggregates, reverse))
            scanned = scanned.join(
                prefix_aggregates, F.struct(*self._group) == F.col("_group"), "left"
            )
            carried = F.col("_carried")
        combined_cols = {
            name: agg.combine(F.col(name), carried[name])
            for name, agg in aggregates.items()
        }
        return scanned.withColumns(combined_cols).drop("_group", "_carried")

    def _carried(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate], reverse: bool
    ) -> DataFrame:
        """Return one row per slice, with the aggregates over all preceding slices of the same key."""

        def aggregate_slice(agg: RunningAggregate) -> Column:
            if agg.aggregate is not _last:
                return agg.aggregate(agg.value)
            return (F.min_by if reverse else F.max_by)(
                agg.value, F.when(agg.value.isNotNull(), F.struct(*self._order))
            )

        slices = df.filter(self._is_hot()).groupBy(*self._group)
        summaries = slices.agg(
            *(aggregate_slice(agg).alias(name) for name, agg in aggregates.items())
        )
        key_window = self._window(self._keys, reverse, [_SLICE_COLUMN]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carried = F.struct(
            *(
                agg.aggregate(F.col(name)).over(key_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return summaries.select(
            F.struct(*self._group).alias("_group"), carried.alias("_carried")
        )


def _num_sort_tasks(spark: SparkSession, count: int) -> int | None:
    """Return the number of tasks needed to sort ``count`` rows, or None if Spark's default partitioning is enough."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    required_tasks = math.ceil(
        count / int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))
    )
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return min(required_tasks, max(shuffle_partitions, _MAX_SLICES))


def _sample(
    points: DataFrame, count: int, tasks: int | None
) -> tuple[list[tuple[int, ...]], int]:
    """Return a sorted sample of ``points`` and the samples per slice. The sample is empty if the input is too small to split."""
    conf = points.sparkSession.conf
    num_slices = min(
        max(_SLICES_PER_PARTITION * int(conf.get(SHUFFLE_PARTITIONS_KEY)), tasks or 0),
        _MAX_SLICES,
    )
    rows_per_slice = max(
        count // num_slices,
        int(conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS))),
    )
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = (
        points.sample(step / rows_per_slice, seed=0).collect()
        if count >= 2 * rows_per_slice
        else []
    )
    return sorted(map(tuple, sample)), step
