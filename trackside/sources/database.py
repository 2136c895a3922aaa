"""JDBC access to relational database tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.functions.times import MINUTE
from trackside.schemas import TEXT, struct
from trackside.session import cached, new_work_dir
from trackside.sources.files import create_empty_df

# Settings under this prefix (url, user, password, driver, numPartitions, batchsize) become JDBC options.
JDBC_CONFIG_PREFIX = "spark.trackside.jdbc."

_DEFAULT_OPTIONS = {
    "user": None,
    "password": None,
    "driver": None,
    "numPartitions": "16",
    "batchsize": "10000",
}
_LOAD_LOG_SCHEMA = struct(load_name=TEXT)
_LONG_MAX = 2**63 - 1


def get_database_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL. In local mode, fall back to a new in-memory Derby database."""
    url = spark.conf.get(f"{JDBC_CONFIG_PREFIX}url", None)
    if url is not None:
        return url
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {JDBC_CONFIG_PREFIX}url to a database that all executors can reach"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.file",
        new_work_dir(spark, "derby-log").removeprefix("file:"),
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


class DatabaseTable:
    """An append-only table with no primary key, written by atomic, idempotent loads.

    Executors insert a load into a staging table in parallel. One transaction then copies it to the target table and
    records its name in the load log ``<table>_loads``. A failed or duplicate load therefore never changes what readers
    see.
    """

    def __init__(self, spark: SparkSession, url: str, name: str, schema: StructType):
        self._spark = spark
        self._url = url
        self._name = name
        self._ledger = f"{name}_loads"
        self._schema = schema
        options = {
            key: spark.conf.get(JDBC_CONFIG_PREFIX + key, default)
            for key, default in _DEFAULT_OPTIONS.items()
        }
        self._options = {
            key: value for key, value in options.items() if value is not None
        }

    def create(self) -> None:
        """Create the table and its load log if they do not exist."""
        self._create(self._name, self._schema)
        self._create(
            self._ledger,
            _LOAD_LOG_SCHEMA,
            createTableColumnTypes="load_name VARCHAR(999)",
        )

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append ``df``, projected to the table's columns, unless ``load_name`` is already committed."""
        # Match the column order of the target table, which may have been created externally.
        with cached(df.select(*self._read(self._name).columns)) as aligned_df:
            row_count = aligned_df.count()
            if not self.has(load_name):
                self._stage_and_commit(aligned_df, row_count, load_name)

    def has(self, load_name: str) -> bool:
        """Return whether ``load_name`` has been committed."""
        return (
            not self._read(self._ledger)
            .filter(F.col("load_name") == load_name)
            .isEmpty()
        )

    def read(self, split_by: str | None = None) -> DataFrame:
        """Read the table, filling in nulls for any schema columns that an older table lacks.

        If ``split_by`` names a column in seconds, read in parallel over range partitions of roughly equal row count.
        """
        df = self._read(self._name)
        columns = {name.lower(): name for name in df.columns}
        if split_by is not None:
            predicates = self._ranges(columns[split_by])
            df = self._spark.read.jdbc(
                self._url, self._name, predicates=predicates, properties=self._options
            )
        missing = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self._schema
            if field.name not in columns
        }
        return df.withColumns(missing).select(*self._schema.names)

    def register(self, name: str) -> None:
        """Register the table as a temporary view, which keeps credentials out of the catalog."""
        self.create()
        self.read().createOrReplaceTempView(name.rpartition(".")[2])

    def _ranges(self, name: str) -> list[str]:
        """Build predicates that partition the table at a column's quantiles, using a database-side histogram."""
        with self._transaction() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        column = f"{quote}{name}{quote}"
        num_partitions = int(self._options["numPartitions"])
        bins_sql = f"SELECT MIN({column}) AS low, COUNT(*) AS total FROM {self._name} GROUP BY {column} / {MINUTE}"
        probabilities = F.lit([i / num_partitions for i in range(num_partitions)])
        histogram_df = self._read(f"({bins_sql}) bins")
        quantiles = histogram_df.agg(
            F.percentile("low", probabilities, F.col("total").cast("long"))
        ).first()[0]
        bounds = sorted(
            {
                max(min(int(quantile), _LONG_MAX), -_LONG_MAX)
                for quantile in quantiles or [0]
            }
        )
        inner_predicates = (
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        )
        return [
            f"{column} IS NULL OR {column} < {bounds[0]}",
            *inner_predicates,
            f"{column} >= {bounds[-1]}",
        ]

    def _stage_and_commit(self, df: DataFrame, row_count: int, load_name: str) -> None:
        staging_table = f"{self._name}_{uuid.uuid4().hex[:12]}"
        self._create(staging_table, df.schema)
        try:
            self._insert(df, staging_table)
            # If an executor is lost just after committing, its task is retried and stages duplicate rows.
            if (
                staged_count := self._aggregate("COUNT(*)", staging_table)
            ) != row_count:
                raise OSError(
                    f"staged {staged_count} rows for {self._name} instead of {row_count}; repeat the load"
                )
            with self._transaction() as connection:
                connection.createStatement().executeUpdate(
                    f"INSERT INTO {self._name} SELECT * FROM {staging_table}"
                )
                statement = connection.prepareStatement(
                    f"INSERT INTO {self._ledger} VALUES (?)"
                )
                statement.setString(1, load_name)
                statement.executeUpdate()
        finally:
            with self._transaction() as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.jdbc(self._url, table, properties=self._options)

    def _create(self, table: str, schema: StructType, **options: str) -> None:
        create_empty_df(self._spark, schema).write.jdbc(
            self._url, table, "ignore", {**self._options, **options}
        )

    def _insert(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self._url, table, "append", self._options)

    def _aggregate(self, expression: str, table: str) -> int:
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT {expression} FROM {table}"
            )
            result.next()
            return result.getLong(1)

    @contextmanager
    def _transaction(self) -> Iterator:
        manager = self._spark._jvm.java.sql.DriverManager
        connection = manager.getConnection(
            self._url, self._options.get("user"), self._options.get("password")
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
