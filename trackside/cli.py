"""Command-line interface with one subcommand per job. Run ``python -m trackside --help`` for the list."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession

from trackside import plans
from trackside.functions.labels import HEADINGS
from trackside.jobs import pages
from trackside.jobs.archive import archive_by_day
from trackside.jobs.backfill import (
    backfill_anomalies,
    backfill_board,
    backfill_tracking,
)
from trackside.jobs.compaction import compact_output_tables
from trackside.jobs.publish import Publisher
from trackside.schemas import FEED_FETCHES, FEED_SOURCES
from trackside.session import build_session
from trackside.sources.tables import ParquetTable, read_flat_tables, read_input
from trackside.streaming import detector, ingest, polling, suite, tracking
from trackside.streaming.board import BoardRefresher
from trackside.streaming.runner import wait_for

_PRINT_BATCH_ROWS = 10_000

# Each subcommand's options are derived from its function signature. Parameters without a default are required.
_OPTIONS = {
    "feeds": {
        "help": "the feed list (feed_id, feed_name, url), as Parquet or as a .csv file with a header"
    },
    "fetches": {"help": "the fetch log"},
    "source": {"help": "the topic to read: a folder or kafka://host:port/name"},
    "vehicles": {"help": "the vehicle topic: a folder or kafka://host:port/name"},
    "updates": {"help": "the update topic: a folder or kafka://host:port/name"},
    "target": {
        "help": "the folder that holds the output tables; streaming jobs and pages also take a jdbc: address"
    },
    "progress": {"help": "the folder in which the job saves its progress"},
    "continuous": {
        "action": "store_true",
        "help": "keep running instead of ending when the input is used up",
    },
    "lateness": {
        "type": int,
        "help": "forget rows that no record this many seconds late can match; by default none",
    },
    "database": {"help": "the catalog database in which to enter the tables"},
    "data": {"help": "the folder of stored input tables"},
    "now": {
        "type": int,
        "help": "the Unix second that the board describes; by default the current time",
    },
    "routes": {"nargs": "*", "help": "the routes to show; by default all"},
    "dates": {
        "nargs": "*",
        "type": date.fromisoformat,
        "help": "the UTC dates to rewrite; by default all",
    },
    "every": {
        "type": int,
        "help": "refresh at this interval in seconds, until interrupted",
    },
    "out": {"help": "write the result to this folder instead of printing it"},
    "page": {"help": "the folder to which the page and its changes are written"},
    "name": {"help": "the name of a ready-made query"},
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``trackside.plans``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not module.__name__.endswith("_sql")
        and not name.startswith("_")
    }


def _read_feeds(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(FEED_SOURCES)
    return (
        reader.csv(path, header=True, mode="FAILFAST")
        if path.endswith(".csv")
        else reader.parquet(path)
    )


def _print_rows(df: DataFrame) -> None:
    """Print all rows without truncation, fetching one partition at a time."""
    lines = chain([df.columns], (list(map(str, row)) for row in df.toLocalIterator()))
    for batch in batched(lines, _PRINT_BATCH_ROWS):
        widths = [max(map(len, column)) for column in zip(*batch, strict=True)]
        for line in batch:
            print("  ".join(map(str.ljust, line, widths)).rstrip())


def _print_page(parts: pages.Page) -> None:
    for name, df in parts.items():
        print(f"\n{name}")
        _print_rows(df.withColumnsRenamed(HEADINGS))


def _serve(page: Callable[[], pages.Page], out: str | None, every: int | None) -> None:
    write_page = _print_page if out is None else partial(pages.export_page, folder=out)
    if every is None:
        write_page(page())
    else:
        pages.refresh_periodically(lambda: write_page(page()), every)


def poll(spark, feeds, fetches, vehicles, updates, progress):
    """Poll the feeds every 30 seconds, log the responses and publish their entities, until interrupted."""
    publisher = Publisher(spark, vehicles, updates, f"{progress}/publisher")
    wait_for(
        polling.start_polling(
            polling.build_poll_requests(_read_feeds(spark, feeds)),
            publisher,
            fetches,
            progress,
        )
    )


def publish(spark, feeds, fetches, vehicles, updates, progress):
    """Publish new polls from a fetch log and print the outcome counts for each feed."""
    publisher = Publisher(spark, vehicles, updates, progress)
    publisher.publish(
        _read_feeds(spark, feeds), ParquetTable(spark, fetches, FEED_FETCHES).read()
    )
    _print_rows(
        publisher.outcomes()
        .groupBy("feed_id", "outcome")
        .count()
        .orderBy("feed_id", "outcome")
    )


def create_tables(spark, target, database=None):
    """Create the four output tables if they are missing."""
    suite.create_tables(spark, target, database)


def ingest_vehicles(spark, source, target, progress, continuous=False):
    """Stream the vehicle topic into processed_vehicle."""
    wait_for(
        ingest.start_vehicle_ingest(
            spark, source, target, progress, continuous=continuous
        )
    )


def ingest_updates(spark, source, target, progress, continuous=False):
    """Stream the update topic into processed_stop_updates."""
    wait_for(
        ingest.start_update_ingest(
            spark, source, target, progress, continuous=continuous
        )
    )


def track(spark, vehicles, updates, target, progress, continuous=False, lateness=None):
    """Join both topics into trip_tracking."""
    options = {"continuous": continuous, "lateness": lateness}
    wait_for(
        tracking.start_trip_tracking(
            spark, vehicles, updates, target, progress, **options
        )
    )


def detect(spark, source, target, progress, continuous=False, data=None):
    """Score the update topic into trip_delay_anomalies. With --data, warm-start from the stored stop updates."""
    if data is not None:
        detector.warm_start(read_input(spark, data, "stop_updates"), progress)
    wait_for(
        detector.start_anomaly_detector(
            spark, source, target, progress, continuous=continuous
        )
    )


def run_all(
    spark, vehicles, updates, target, progress, continuous=False, database=None
):
    """Create the tables and run all four streaming jobs."""
    suite.run_jobs(
        spark,
        vehicles,
        updates,
        target,
        progress,
        continuous=continuous,
        database=database,
    )


def backfill(spark, data, target):
    """Rebuild trip_tracking, the board and trip_delay_anomalies from the stored flat tables."""
    positions, updates = read_flat_tables(spark, data)
    backfill_tracking(positions, updates, target)
    backfill_board(positions, updates, target)
    backfill_anomalies(updates, target)


def compact(spark, target):
    """Compact the output tables into daily partitions and list the superseded directories that can be deleted."""
    for folder in compact_output_tables(spark, target):
        print(folder.path)


def archive(spark, data, target, dates=()):
    """Deduplicate the stored stop updates and overwrite their daily partitions in stop_archive."""
    _print_rows(
        archive_by_day(
            read_input(spark, data, "stop_updates"), f"{target}/stop_archive", dates
        )
    )


def board(spark, target, now=None, routes=(), out=None, every=None):
    """Show the live board from the output tables."""
    _serve(lambda: pages.build_board_page(spark, target, now, routes), out, every)


def refresh_board(
    spark, vehicles, updates, page, progress, routes=(), continuous=False
):
    """Refresh the board directly from the topics every 30 seconds and record the changes from each refresh."""
    BoardRefresher(spark, page, progress).run(
        vehicles, updates, routes, continuous=continuous
    )


def anomalies(spark, target, out=None, every=None):
    """Show the anomaly page from the output tables."""
    _serve(
        lambda: pages.build_anomalies_page(pages.read_anomaly_scores(spark, target)),
        out,
        every,
    )


def query(spark, name, data, out=None):
    """Run a built-in query on stored input tables."""
    result_df = get_builtin_queries()[name](spark, data)
    if out is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(out)


_COMMANDS = (
    poll,
    publish,
    create_tables,
    ingest_vehicles,
    ingest_updates,
    track,
    detect,
    run_all,
    backfill,
    compact,
    archive,
    board,
    refresh_board,
    anomalies,
    query,
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackside", description="Realtime transit analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    options = {
        **_OPTIONS,
        "name": {
            **_OPTIONS["name"],
            "choices": sorted(get_builtin_queries()),
            "metavar": "NAME",
        },
    }
    for func in _COMMANDS:
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for name, parameter in list(inspect.signature(func).parameters.items())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{name}",
                required=required,
                default=argparse.SUPPRESS,
                **options[name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand. Job failures propagate."""
    options = vars(_parser().parse_args(argv))
    try:
        options.pop("run")(
            SparkSession.getActiveSession() or build_session(), **options
        )
    except KeyboardInterrupt:
        sys.exit("Interrupted. The same command resumes from the saved progress.")
