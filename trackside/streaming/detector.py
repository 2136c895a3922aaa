"""Streaming anomaly detection, with route histories persisted between micro-batches.

Spark's keyed state would send all of a route's rows in a micro-batch to one Python task. Instead, the histories are
stored in a small table and prepended to each batch's events, so a hot route is spread across tasks as in a backfill.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.operators.baselines import score_against_baseline, usual_delays
from trackside.operators.detector import EVENT_DETAIL_COLUMNS, score_series
from trackside.operators.entities import decode_records, stop_rows
from trackside.operators.history import (
    FIRST_SCORED_EVENT,
    MAX_RETAINED_DELAYS,
    DelaySeries,
    select_delay_events,
    extend_histories,
    get_latest_delays,
)
from trackside.schemas import (
    DOUBLE,
    FLAG,
    INT,
    LONG,
    ROUTE_HISTORIES,
    STOP_UPDATES,
    TEXT,
    UPDATE_TOPIC,
    struct,
)
from trackside.session import cached
from trackside.sources.streams import read_stream
from trackside.sources.topics import open_topic
from trackside.sources.versioned import VersionedTable
from trackside.streaming.backlog import start_ordered_job
from trackside.streaming.ingest import JobOutput, read_decoded_stream
from trackside.streaming.runner import start_job

_EVENT = struct(record_id=LONG, stop_index=INT, route_id=TEXT)
HISTORY_AUDIT = struct(
    _EVENT, arrival_delay=INT, history_size=INT, stored_values=INT, history_sum=LONG
)
USUAL_DELAY_SCORES = struct(
    _EVENT,
    stop_id=TEXT,
    arrival_delay=INT,
    usual_delay=DOUBLE,
    sigma=DOUBLE,
    is_anomaly=FLAG,
)


def _open_histories_table(spark: SparkSession, progress: str) -> VersionedTable:
    return VersionedTable(spark, f"{progress}/histories", ROUTE_HISTORIES)


def read_histories(spark: SparkSession, progress: str) -> DataFrame:
    """Read the route histories in ``progress``, flagging routes with enough streamed observations to be scored."""
    is_ready = F.col("observations") >= FIRST_SCORED_EVENT
    return (
        _open_histories_table(spark, progress)
        .read()
        .select("route_id", "observations", "history", is_ready.alias("is_ready"))
    )


def warm_start(stored_updates: DataFrame, progress: str) -> None:
    """Seed a job's histories from stored stop updates if it has none. Seeded values do not count as observations."""
    histories = _open_histories_table(stored_updates.sparkSession, progress)
    if histories.last_load() is None:
        initial_histories = get_latest_delays(stored_updates, MAX_RETAINED_DELAYS)
        histories.write(
            initial_histories.withColumn("observations", F.lit(0).cast("long")),
            "stored",
        )


def _start_scoring(
    name: str,
    spark: SparkSession,
    source: str,
    score: Callable[[DelaySeries], DataFrame],
    output: JobOutput,
    progress: str,
    continuous: bool,
) -> StreamingQuery:
    histories = _open_histories_table(spark, progress)

    def process_step(records: DataFrame, load_id: str) -> None:
        with cached(decode_records(records, UPDATE_TOPIC)) as batch:
            events = select_delay_events(stop_rows(batch), *EVENT_DETAIL_COLUMNS)
            previous_histories = histories.read()
            series = DelaySeries(
                events,
                unique=True,
                earlier=previous_histories.select(
                    "route_id", "observations", "history"
                ),
            )
            output.append(score(series), batch, load_id)
            histories.write(extend_histories(previous_histories, events), load_id)

    backlog = open_topic(spark, source).stream(whole_backlog=True)
    return start_ordered_job(
        name, backlog, process_step, progress, histories, continuous=continuous
    )


def start_anomaly_detector(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Score every stop in the trip updates from ``source``, writing to ``trip_delay_anomalies`` in ``target``."""
    output = JobOutput(spark, target, "trip_delay_anomalies")
    return _start_scoring(
        "anomaly_detector", spark, source, score_series, output, progress, continuous
    )


def _build_history_audit(series: DelaySeries) -> DataFrame:
    is_seeded = F.col("position") + F.col("observations") < 0
    audit_df = series.with_history(
        stored_values=is_seeded.cast("int"), history_sum=F.col("arrival_delay")
    )
    return audit_df.withColumns(
        {
            "stored_values": F.zeroifnull("stored_values").cast("int"),
            "history_sum": F.zeroifnull("history_sum"),
        }
    )


def start_history_audit(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Like the detector, but write each event's history size, sum and seeded value count to ``history_audit``."""
    output = JobOutput(spark, target, "history_audit", HISTORY_AUDIT)
    return _start_scoring(
        "history_audit",
        spark,
        source,
        _build_history_audit,
        output,
        progress,
        continuous,
    )


def start_history_updater(
    spark: SparkSession, source: str, progress: str, *, continuous: bool = False
) -> StreamingQuery:
    """Update the route histories from a stream of flat stop updates, without scoring. Events are deduplicated."""
    histories = _open_histories_table(spark, progress)

    def process_step(batch: DataFrame, load_id: str) -> None:
        previous_histories = histories.read()
        new_events = batch.distinct().join(
            previous_histories, ["record_id", "stop_index"], "anti"
        )
        histories.write(extend_histories(previous_histories, new_events), load_id)

    events = select_delay_events(
        read_stream(spark, source, STOP_UPDATES, whole_backlog=True)
    )
    return start_ordered_job(
        "history_keeper",
        events,
        process_step,
        progress,
        histories,
        continuous=continuous,
    )


def start_usual_delay_scoring(
    stored_updates: DataFrame,
    source: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Score delays from ``source`` against each stop's baseline, writing to ``usual_delay_scores`` in ``target``.

    The baseline is computed from ``stored_updates`` on the first run and saved in ``progress``, so restarts reuse it.
    """
    spark = stored_updates.sparkSession
    baseline_df = usual_delays(stored_updates)
    baseline_table = VersionedTable(spark, f"{progress}/baseline", baseline_df.schema)
    if baseline_table.last_load() is None:
        baseline_table.write(baseline_df, "stored")
    output = JobOutput(spark, target, "usual_delay_scores", USUAL_DELAY_SCORES)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            output.append(
                score_against_baseline(
                    stop_rows(batch, defaults=False), baseline_table.read()
                ),
                batch,
                load_id,
            )

    records = read_decoded_stream(spark, source, UPDATE_TOPIC)
    return start_job(
        "usual_delay_scoring", records, process_batch, progress, continuous=continuous
    )
