"""Feed poller: fetches a snapshot of every feed at a fixed interval and publishes its entities."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.jobs.publish import Publisher
from trackside.operators.feeds import MAX_ATTEMPTS, choose_fetches
from trackside.sources.feeds import (
    FETCH_LOG,
    RETRY_SECONDS,
    Transport,
    fetch_feeds,
    get_url,
)
from trackside.sources.tables import ParquetTable
from trackside.streaming.runner import start_job

POLL_SECONDS = 30

_IDS_PER_MICROSECOND = 1000

_log = logging.getLogger(__name__)


def _create_poll_stream(spark: SparkSession) -> DataFrame:
    """Emit one poll per micro-batch. ``poll_id`` is the batch time and ``session_id`` the call time, in Unix ms."""
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    session_id = F.lit(time.time_ns() // 1_000_000).alias("session_id")
    return ticks.select(
        session_id, F.unix_millis(F.current_timestamp()).alias("poll_id")
    )


def build_poll_requests(feeds: DataFrame, polls: DataFrame | None = None) -> DataFrame:
    """Build a stream with one request per feed per poll. ``feeds`` is static configuration and is read once.

    ``polls`` is an optional stream of ``session_id`` and ``poll_id`` to replay. By default, polls are generated
    indefinitely from the wall clock.
    """
    urls_by_feed = dict(feeds.select("feed_id", "url").collect())
    url_map = F.map_from_arrays(
        F.lit(list(urls_by_feed)), F.lit(list(urls_by_feed.values()))
    ).cast("map<long, string>")
    polls = _create_poll_stream(feeds.sparkSession) if polls is None else polls
    return polls.select(
        "session_id", "poll_id", F.explode(url_map).alias("feed_id", "url")
    )


def _log_fetch_failures(fetches: DataFrame) -> None:
    failures = (
        fetches.filter(F.col("cause").isNotNull())
        .groupBy("feed_id", "attempt", "cause")
        .count()
    )
    for feed_id, attempt, cause, count in sorted(failures.collect()):
        outcome = "was skipped" if attempt == MAX_ATTEMPTS else "was asked again"
        _log.warning(
            "feed %d failed and %s in %d polls: %s", feed_id, outcome, count, cause
        )


def start_polling(
    requests: DataFrame,
    publisher: Publisher,
    fetch_log: str,
    progress: str,
    *,
    continuous: bool = True,
    every_seconds: int = POLL_SECONDS,
    retry_seconds: float = RETRY_SECONDS,
    transport: Transport = get_url,
) -> StreamingQuery:
    """Execute a stream of ``requests``, append every attempt to the table at ``fetch_log``, and publish the responses.

    Responses are logged before they are published, so a poll replayed after a restart publishes what it originally
    fetched. A feed that fails twice is skipped for that poll without affecting the other feeds. The cause of every
    failure is stored in the fetch log and logged as a warning.
    """
    fetch_log_table = ParquetTable(requests.sparkSession, fetch_log, FETCH_LOG)

    def fetch_and_publish(batch_df: DataFrame, load_id: str) -> None:
        if not fetch_log_table.has(load_id):
            fetch_log_table.append(
                fetch_feeds(batch_df, transport, retry_seconds), load_id
            )
        fetches = fetch_log_table.read([load_id])
        _log_fetch_failures(fetches)
        # Deriving record IDs from the logged fetch time keeps them increasing and stable across replays.
        min_fetch_micros = fetches.agg(
            F.zeroifnull(F.min(F.unix_micros("fetched_at")))
        ).first()[0]
        publisher.deliver(
            choose_fetches(fetches),
            fetches,
            load_id,
            first_record_id=min_fetch_micros * _IDS_PER_MICROSECOND,
        )

    return start_job(
        "polling",
        requests,
        fetch_and_publish,
        progress,
        continuous=continuous,
        every_seconds=every_seconds,
    )
