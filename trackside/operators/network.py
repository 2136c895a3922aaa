"""Rail network topology and delay propagation, derived from stop updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.columns import has_text
from trackside.operators.calls import LATE_THRESHOLD_SECONDS, get_latest_per_call
from trackside.operators.graphs import connected_components, shortest_paths
from trackside.operators.groups import last_per_key, with_group_min_and_size
from trackside.operators.timeline import Timeline, last_before
from trackside.schemas import RUN_KEY, STOP_ORDER
from trackside.session import materialize

# Late trains that reach a stop within this many seconds of each other belong to the same cascade.
CASCADE_GAP_SECONDS = 600

_SEGMENT_KEY = ("from_stop", "to_stop")


def build_stop_edges(
    updates: DataFrame, src_columns: Sequence[str] = (), dst_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one edge per pair of consecutive, different stops in each update, ignoring duplicate rows.

    ``src_columns`` come from the ``from_stop`` row and ``dst_columns`` from the ``to_stop`` row.
    Each row is exploded into its incoming and outgoing edge, so pairing takes only one scan and one shuffle.
    """
    is_src = F.col("role") == 0
    endpoints = updates.filter(has_text("stop_id")).withColumn(
        "role", F.explode(F.lit([0, 1]).cast("array<long>"))
    )
    edges = endpoints.groupBy(
        "record_id", (F.col("stop_index") - F.col("role")).alias("stop_index")
    ).agg(
        F.first(
            F.when(is_src, F.struct(F.col("stop_id").alias("from_stop"), *src_columns)),
            True,
        ).alias("first"),
        F.first(
            F.when(~is_src, F.struct(F.col("stop_id").alias("to_stop"), *dst_columns)),
            True,
        ).alias("second"),
    )
    return edges.select("record_id", "stop_index", "first.*", "second.*").filter(
        F.col("from_stop") != F.col("to_stop")
    )


def _build_timed_edges(
    updates: DataFrame, src_columns: Sequence[str] = (), dst_columns: Sequence[str] = ()
) -> DataFrame:
    edges = build_stop_edges(
        updates, ("departure_time", *src_columns), ("arrival_time", *dst_columns)
    )
    departure = F.col("departure_time")
    arrival = F.col("arrival_time")
    return edges.filter((departure > 0) & (departure < arrival)).withColumn(
        "seconds", arrival - departure
    )


def compute_segment_times(updates: DataFrame) -> DataFrame:
    """Compute each segment's exact median travel time and mean delay gain, using the latest update per run."""
    edges = _build_timed_edges(
        updates, (*RUN_KEY, "ingest_ts", "departure_delay"), ["arrival_delay"]
    ).filter(has_text(*RUN_KEY))
    delay_gain = F.col("arrival_delay").cast("long") - F.col("departure_delay")
    edges = edges.select(
        *RUN_KEY, *_SEGMENT_KEY, *STOP_ORDER, "seconds", delay_gain.alias("gain")
    )
    # Compute the median from a histogram, which has one row per distinct duration regardless of segment traffic.
    histogram = (
        last_per_key(edges, (*RUN_KEY, *_SEGMENT_KEY), STOP_ORDER)
        .groupBy(*_SEGMENT_KEY, "seconds")
        .agg(
            F.count("*").alias("runs"),
            F.sum("gain").alias("gain"),
            F.count("gain").alias("gains"),
        )
    )
    window = Window.partitionBy(*_SEGMENT_KEY)
    cum_runs = F.sum("runs").over(window.orderBy("seconds"))
    midpoint = F.sum("runs").over(window) / 2
    return (
        histogram.withColumn(
            "middle",
            F.when(
                midpoint.between(cum_runs - F.col("runs"), cum_runs), F.col("seconds")
            ),
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.sum("runs").alias("runs"),
            F.avg("middle").alias("median_seconds"),
            F.try_divide(F.sum("gain"), F.sum("gains")).alias("mean_delay_gain"),
        )
    )


def _with_component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("label", F.coalesce("label", "node"))


def find_connected_networks(updates: DataFrame) -> DataFrame:
    """Return each stop with the minimum stop ID and the size of its connected component."""
    stops = (
        updates.filter(has_text("stop_id"))
        .select(F.col("stop_id").alias("node"))
        .distinct()
    )
    labelled = _with_component_labels(
        stops, build_stop_edges(updates).select(*_SEGMENT_KEY).toDF("node", "other")
    )
    networks = with_group_min_and_size(labelled, "label", F.col("node"))
    return networks.select("node", "leader", "members").toDF(
        "stop_id", "component", "component_stops"
    )


def compute_travel_times(updates: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Compute the shortest travel time from any of ``origins`` to each reachable stop, breaking ties by fewest hops."""
    edges = (
        _build_timed_edges(updates)
        .select(*_SEGMENT_KEY, "seconds")
        .toDF("node", "other", "weight")
    )
    sources = updates.sparkSession.range(1).select(
        F.explode(F.lit(list(origins)).cast("array<string>")).alias("node")
    )
    return shortest_paths(edges, sources).toDF("stop_id", "seconds", "hops")


def find_delay_cascades(updates: DataFrame) -> DataFrame:
    """Return each late run with its cascade's size and origin (the run that was late first).

    Each late call is linked only to the previous late call at the same stop. Any two calls within the gap threshold
    are connected transitively, so this yields the same cascades as comparing all pairs.
    """
    arrival = F.col("arrival_time")
    node = F.col("node")
    late_calls = materialize(
        get_latest_per_call(updates, "arrival_delay", "arrival_time")
        .filter((F.col("arrival_delay") > LATE_THRESHOLD_SECONDS) & (arrival > 0))
        .select(
            *RUN_KEY,
            F.to_json(F.array(*RUN_KEY)).alias("node"),
            "stop_id",
            arrival,
            "record_id",
            "stop_index",
        )
    )
    timeline = Timeline(
        late_calls, ["stop_id"], ("arrival_time", "record_id", "stop_index")
    )
    with_previous = timeline.scan(
        late_calls, ahead=last_before(F.struct(arrival, node))
    )
    edges = with_previous.filter(
        arrival - F.col("ahead.arrival_time") <= CASCADE_GAP_SECONDS
    )
    runs = late_calls.groupBy(*RUN_KEY, node).agg(F.min(arrival).alias("first_late"))
    labelled = _with_component_labels(
        runs, edges.select(node, F.col("ahead.node").alias("other"))
    )
    return with_group_min_and_size(
        labelled, "label", F.struct("first_late", *RUN_KEY)
    ).select(
        *RUN_KEY,
        "first_late",
        *(F.col("leader")[name].alias(f"origin_{name}") for name in RUN_KEY),
        F.col("members").alias("cascade_runs"),
    )
