"""Run one of the corpus queries on stored tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trackside.llm import queries
from trackside.session import build_session

QUERIES = {
    name: func
    for name, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m trackside.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the corpus's tables"
        )
        subparser.add_argument(
            "--out", required=True, help="the folder to write, which must not exist yet"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    QUERIES[args.query](spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
