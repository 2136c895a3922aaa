"""Orchestration of the four main streaming jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.schemas import OUTPUT_TABLES
from trackside.sources.tables import open_table
from trackside.streaming.detector import start_anomaly_detector
from trackside.streaming.ingest import start_update_ingest, start_vehicle_ingest
from trackside.streaming.runner import wait_for
from trackside.streaming.tracking import start_trip_tracking

_TABLES_BY_JOB = {
    "trip_tracking": "trip_tracking",
    "anomaly_detector": "trip_delay_anomalies",
    "vehicle_ingest": "processed_vehicle",
    "update_ingest": "processed_stop_updates",
}


def _register_table(
    spark: SparkSession, target: str, database: str | None, name: str
) -> None:
    """Register an output table's current contents for SQL queries, creating the table if it does not exist."""
    table = open_table(spark, target, name)
    table.create()
    if database is None:
        table.read().createOrReplaceTempView(name)
    else:
        table.register(f"{database}.{name}")


def create_tables(
    spark: SparkSession, target: str, database: str | None = None
) -> None:
    """Create any missing output tables under ``target`` and register all four for SQL queries.

    Tables are registered in the catalog under ``database`` if it is given, and as temporary views otherwise.
    """
    if database is not None:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for name in OUTPUT_TABLES:
        _register_table(spark, target, database, name)


def run_jobs(
    spark: SparkSession,
    vehicles: str,
    updates: str,
    target: str,
    progress: str,
    *,
    continuous: bool = False,
    database: str | None = None,
) -> None:
    """Run both ingest jobs, trip tracking and the anomaly detector concurrently on the two topics.

    Each job has its own checkpoint directory under ``progress``. Returns once the available input is processed or, if
    ``continuous`` is set, runs until interrupted and then stops all four jobs. A failed job leaves the others running
    and is reported in ``JobsFailedError``. Each table's new loads become visible to SQL while the jobs run.
    """
    jobs = {
        "trip_tracking": (start_trip_tracking, vehicles, updates),
        "anomaly_detector": (start_anomaly_detector, updates),
        "vehicle_ingest": (start_vehicle_ingest, vehicles),
        "update_ingest": (start_update_ingest, updates),
    }
    create_tables(spark, target, database)
    queries = []
    try:
        for name, (start_query, *sources) in jobs.items():
            queries.append(
                start_query(
                    spark, *sources, target, f"{progress}/{name}", continuous=continuous
                )
            )
        wait_for(
            *queries,
            after_batch=lambda job: _register_table(
                spark, target, database, _TABLES_BY_JOB[job]
            ),
        )
    finally:
        for query in queries:
            query.stop()
        create_tables(spark, target, database)


def compute_table_totals(spark: SparkSession, target: str) -> DataFrame:
    """Compute the row count and total arrival delay per output table and route, for reconciling the jobs."""
    table_dfs = (
        open_table(spark, target, name).read().withColumn("table_name", F.lit(name))
        for name in OUTPUT_TABLES
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
    )
    return combined_df.groupBy("table_name", "route_id").agg(
        F.count("*").alias("row_count"), F.sum("arrival_delay").alias("delay_sum")
    )
