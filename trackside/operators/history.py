"""Per-route arrival delay time series and the rolling history preceding each event."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trackside.functions.columns import with_defaults
from trackside.functions.memory import reuse_freed_memory
from trackside.operators.groups import top_n_per_key
from trackside.operators.timeline import Timeline, sum_before
from trackside.schemas import DOUBLE, STOP_ORDER, struct
from trackside.session import get_parallelism

# The detector keeps a route's last 200 delays and starts scoring at its 50th. Both counts include the event being
# scored, which is never part of its own history.
MAX_RETAINED_DELAYS = 200
FIRST_SCORED_EVENT = 50
MAX_HISTORY = MAX_RETAINED_DELAYS - 1
MIN_HISTORY = FIRST_SCORED_EVENT - 1

# Takes a block's delays, their positions, and the index of the first output row. Returns one array per result column.
BlockKernel = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, ...]]

# Sentinel timestamp (Unix microseconds) that sorts delays from a prior history before any real event.
_MIN_TIME_SENTINEL = -(2**62)


def select_delay_events(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns required for a delay series, plus ``extra_columns``. Null delays default to 0."""
    return with_defaults(
        updates, *STOP_ORDER, "route_id", "arrival_delay", *extra_columns
    )


class DelaySeries:
    """Per-route series of events from ``select_delay_events``, in ingestion order.

    Long series are split into chunks of consecutive events, each prefixed with a copy of its lookback rows, so the
    number of tasks for a route scales with the length of its series.

    Rows are deduplicated unless the caller declares them ``unique``. ``earlier`` resumes series from prior state: its
    ``history`` arrays are prepended to the events, with a negative ``position`` and its other columns attached.
    """

    def __init__(
        self,
        events: DataFrame,
        *,
        unique: bool = False,
        earlier: DataFrame | None = None,
    ):
        self.timeline = Timeline(events, ["route_id"], STOP_ORDER)
        self._events = events
        self._has_copies = not unique
        self._earlier = earlier

    def with_history(self, **sums: Column) -> DataFrame:
        """Add ``history_size``, ``oldest_delay``, ``newest_delay`` and rolling ``sums`` over each event's history.

        Each sum is the difference of two running totals, so its cost does not depend on the length of the history.
        """
        events = self._after_earlier(self._events.withColumn("position", F.lit(0)))
        rows, window = self.timeline.trailing(
            events, MAX_HISTORY, distinct=self._has_copies
        )
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)

        def lag_by_history(name: str) -> Column:
            return F.lag(name, MAX_HISTORY).over(window)

        stats = {
            "history_size": F.least(
                F.row_number().over(window) - 1, F.lit(MAX_HISTORY)
            ),
            "oldest_delay": F.coalesce(
                lag_by_history("arrival_delay"),
                F.first("arrival_delay").over(preceding),
            ),
            "newest_delay": F.lag("arrival_delay").over(window),
            **{name: F.col(name) - F.zeroifnull(lag_by_history(name)) for name in sums},
        }
        running_totals = rows.withColumns(
            {name: F.sum(value).over(preceding) for name, value in sums.items()}
        )
        output_rows = running_totals.withColumns(stats).where(
            F.col("is_own") & (F.col("position") >= 0)
        )
        return output_rows.select(*self._events.columns, *stats)

    def apply(
        self,
        kernel: BlockKernel,
        *results: str,
        lookback: int = MAX_HISTORY,
        size: int = 2048,
    ) -> DataFrame:
        """Add a 0-based ``position`` and the double columns named in ``results``, converting NaN to null.

        ``kernel`` computes the results in blocks of ``size`` events, with ``lookback`` preceding events as context.
        A new block starts whenever the 1-based event number is a multiple of ``size``.
        """
        numbered = self.timeline.scan(
            self._events, distinct=self._has_copies, position=sum_before(F.lit(1))
        )
        columns = numbered.columns
        schema = struct(numbered.schema.toNullable(), **dict.fromkeys(results, DOUBLE))
        arrow_schema = to_arrow_schema(schema)

        def apply_kernel(block: pa.Table) -> pa.Table:
            reuse_freed_memory()
            block = block.sort_by("position")
            output = block.filter(block["is_own"]).select(columns)
            delays = block["arrival_delay"].to_numpy().astype(float)
            positions = block["position"].to_numpy()
            arrays = (
                pa.array(arr, from_pandas=True)
                for arr in kernel(delays, positions, len(block) - len(output))
            )
            return pa.table([*output.columns, *arrays], schema=arrow_schema)

        event_number = F.col("position") + 1
        primary_block = F.floor(event_number / size)
        last_overlap_block = F.floor((event_number + lookback) / size)
        return (
            self._after_earlier(numbered)
            .withColumn(
                "block", F.explode(F.sequence(primary_block, last_overlap_block))
            )
            .where(F.col("block") >= 0)
            .withColumn(
                "is_own", (F.col("block") == primary_block) & (event_number > 0)
            )
            # Fix the partition count, because AQE would over-coalesce these small but compute-heavy partitions.
            .repartition(get_parallelism(numbered.sparkSession), "route_id", "block")
            .groupBy("route_id", "block")
            .applyInArrow(apply_kernel, schema)
        )

    def _after_earlier(self, events: DataFrame) -> DataFrame:
        if self._earlier is None:
            return events
        prior_histories = self._earlier.join(
            self._events.select("route_id").distinct(), "route_id", "semi"
        )
        delays = prior_histories.select(
            "*", F.posexplode("history").alias("stop_index", "arrival_delay")
        )
        sort_columns = {
            "ingest_ts": F.timestamp_micros(F.lit(_MIN_TIME_SENTINEL)),
            "record_id": F.lit(0),
            "position": F.col("stop_index") - F.size("history"),
        }
        return events.unionByName(
            delays.withColumns(sort_columns).drop("history"), allowMissingColumns=True
        )


def summarize_histories(updates: DataFrame) -> DataFrame:
    """Summarize the history that the detector would fit for each distinct stop update."""
    summaries = DelaySeries(select_delay_events(updates)).with_history(
        history_sum=F.col("arrival_delay")
    )
    return summaries.select(
        "record_id",
        "stop_index",
        "route_id",
        "arrival_delay",
        "history_size",
        "oldest_delay",
        "newest_delay",
        "history_sum",
        (F.col("history_size") >= MIN_HISTORY).alias("is_ready"),
    )


def _collect_histories(recent_events: DataFrame) -> DataFrame:
    """Collect a small set of recent delays per route into ``history``, oldest first, with the last event's IDs."""
    ordered = F.sort_array(F.collect_list(F.struct(*STOP_ORDER, "arrival_delay")))
    last_ids = (
        F.element_at(ordered, -1)[name].alias(name)
        for name in ("record_id", "stop_index")
    )
    return recent_events.groupBy("route_id").agg(
        ordered["arrival_delay"].alias("history"), *last_ids
    )


def get_latest_delays(updates: DataFrame, n: int) -> DataFrame:
    """Return each route's delay ``history`` over its last ``n`` distinct stop updates, with the last update's IDs."""
    events = select_delay_events(updates)
    return _collect_histories(
        Timeline(events, ["route_id"], STOP_ORDER).newest(events, n)
    )


def extend_histories(histories: DataFrame, events: DataFrame) -> DataFrame:
    """Update each route's retained ``history`` and ``observations`` count with new, already deduplicated events."""
    events = events.select(*STOP_ORDER, "route_id", "arrival_delay")
    counts = events.groupBy("route_id").agg(F.count("*").alias("observations"))
    recent_events = top_n_per_key(
        events, ["route_id"], [F.desc(name) for name in STOP_ORDER], MAX_RETAINED_DELAYS
    )
    new_histories = _collect_histories(recent_events).join(counts, "route_id")
    delays = F.concat(
        *(F.coalesce(f"{side}.history", F.array()) for side in ("old", "new"))
    )
    return (
        histories.alias("old")
        .join(new_histories.alias("new"), "route_id", "full")
        .select(
            "route_id",
            (F.zeroifnull("old.observations") + F.zeroifnull("new.observations")).alias(
                "observations"
            ),
            F.slice(
                delays,
                -F.least(F.size(delays), F.lit(MAX_RETAINED_DELAYS)),
                MAX_RETAINED_DELAYS,
            ).alias("history"),
            *(
                F.coalesce(f"new.{name}", f"old.{name}").alias(name)
                for name in ("record_id", "stop_index")
            ),
        )
    )
