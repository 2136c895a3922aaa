"""Helpers for running queries concurrently and exercising large-scale code paths on small tables."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from tests.comparing import records
from trackside.operators.groups import ROWS_PER_SALT_CONF
from trackside.operators.timeline import MIN_SLICE_ROWS_CONF
from trackside.session import SHUFFLE_PARTITIONS_KEY, configured
from trackside.sources.streams import BATCH_BYTES_KEY
from trackside.streaming.backlog import STEP_ROWS_KEY

# Low size thresholds force slicing, salting and multiple micro-batches even on the small test tables.
LARGE_SCALE_SETTINGS = {
    MIN_SLICE_ROWS_CONF: 4,
    ROWS_PER_SALT_CONF: 10,
    STEP_ROWS_KEY: 700,
    BATCH_BYTES_KEY: 16_000,
    SHUFFLE_PARTITIONS_KEY: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
SETTINGS_BY_DATASET = {"sample": {}, "awkward": LARGE_SCALE_SETTINGS}


def run_concurrently(
    spark, queries: Iterable[Callable], data_dir: str, settings: Mapping
) -> dict[Callable, Future]:
    """Run each query in its own session and map it to a future holding its rows or exception.

    Queries run concurrently because a single query on small tables barely uses one core.
    """

    def run_query(query: Callable) -> list[dict]:
        session = spark.newSession()
        with configured(session, settings):
            return records(query(session, data_dir))

    with ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(run_query, query) for query in queries}
