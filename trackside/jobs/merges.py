"""Current-state tables maintained by incremental merges. Loads may arrive out of order or more than once."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.columns import has_text
from trackside.functions.times import period_number, parse_service_date
from trackside.operators.board import STOP_SUMMARY_SCHEMA, merge_summaries
from trackside.operators.calls import PREDICTION_COLUMNS
from trackside.operators.groups import last_per_key
from trackside.schemas import (
    CALL_KEY,
    FEED_ENTITIES,
    INSTANT,
    RECORD_ORDER,
    STOP_ORDER,
    STOP_UPDATES,
    struct,
    select_fields,
)
from trackside.sources.merging import MergeOnReadTable
from trackside.sources.versioned import VersionedTable

_PREDICTION_FIELDS = select_fields(
    STOP_UPDATES, *CALL_KEY, *STOP_ORDER, "route_id", *PREDICTION_COLUMNS
)


def split_by_period(
    df: DataFrame, period_seconds: int
) -> Iterator[tuple[DataFrame, str]]:
    """Yield a DataFrame and load ID for each ``period_seconds`` window of ``ingest_ts``, oldest first."""
    ingest_ts = F.col("ingest_ts")
    for period in sorted(
        df.agg(F.collect_set(period_number(ingest_ts, period_seconds))).first()[0]
    ):
        start, end = (
            F.timestamp_seconds(F.lit(bound * period_seconds))
            for bound in (period, period + 1)
        )
        yield df.filter((ingest_ts >= start) & (ingest_ts < end)), str(
            period * period_seconds
        )


def board_summaries(spark: SparkSession, target: str) -> MergeOnReadTable:
    """Return the ``board_summaries`` table under ``target``, which lets the board avoid a full history scan."""
    return MergeOnReadTable(
        spark, f"{target}/board_summaries", STOP_SUMMARY_SCHEMA, merge_summaries
    )


class CallPredictions:
    """Table at ``path`` holding the latest prediction per call. A load rewrites only its service date partitions."""

    def __init__(self, spark: SparkSession, path: str):
        schema = struct(_PREDICTION_FIELDS, first_seen=INSTANT)
        self._table = VersionedTable(
            spark, path, schema, day=parse_service_date(F.col("start_date"))
        )

    def merge(self, updates_df: DataFrame, load_id: str) -> None:
        """Upsert stop updates by call key."""

        def get_latest_predictions(df: DataFrame) -> DataFrame:
            return last_per_key(
                df, CALL_KEY, STOP_ORDER, first_seen=F.min("first_seen")
            )

        calls_df = updates_df.filter(has_text(*CALL_KEY)).select(
            *_PREDICTION_FIELDS.names
        )
        self._table.merge(
            calls_df.withColumn("first_seen", F.col("ingest_ts")),
            get_latest_predictions,
            load_id,
        )

    def read(self) -> DataFrame:
        """Return one row per call, with its first-seen and last-seen timestamps."""
        last_seen = F.col("ingest_ts").alias("last_seen")
        return self._table.read().select(
            *CALL_KEY,
            "record_id",
            "route_id",
            *PREDICTION_COLUMNS,
            "first_seen",
            last_seen,
        )


class CurrentEntities:
    """Table at ``path`` holding each feed's current entities.

    Deletes are kept as tombstones so that an older, late-arriving upsert cannot restore a deleted entity.
    """

    def __init__(self, spark: SparkSession, path: str):
        deduplicate = partial(last_per_key, keys=("feed_id", "id"), order=RECORD_ORDER)
        self._table = MergeOnReadTable(spark, path, FEED_ENTITIES, deduplicate)

    def merge(self, entities_df: DataFrame) -> None:
        """Apply the upserts and deletes in ``entities_df``, ignoring rows with a null id."""
        self._table.merge(entities_df.filter(F.col("id").isNotNull()))

    def read(self) -> DataFrame:
        """Return the non-deleted entities with their payloads."""
        return self._table.read().filter(~F.col("is_deleted").eqNullSafe(True))
