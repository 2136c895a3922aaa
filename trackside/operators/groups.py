"""Per-key aggregations and joins that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.session import get_parallelism

ROWS_PER_SALT_CONF = "spark.trackside.rowsPerSalt"
SALT_COLUMN = "_salt"

_NUM_SALTS_COLUMN = "_salts"
_DEFAULT_ROWS_PER_SALT = 200
_MAX_SALTED_KEYS = 10_000
_NUM_GROUP_SALTS = 4096


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **figures: Column
) -> DataFrame:
    """Return each key's last row by ``order``, plus the ``figures`` aggregates. Uses map-side aggregation."""
    value_columns = [
        name for name in rows.columns if name not in (*keys, *order, *figures)
    ]
    aggregates = (expr.alias(name) for name, expr in figures.items())
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_columns)).alias("_last"), *aggregates
    )
    return latest.select(*keys, "_last.*", *figures)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order``, with a 1-based row number in ``place``.

    Spark also applies rank filters of up to 1,000 before the shuffle, so each task emits at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def fold_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each input partition, recording each row's occurrence count in ``copies``.

    Call this before a join: duplicates compress so well that adaptive query execution (AQE) misses the skew.
    """
    deduped = rows.groupBy(
        *rows.columns, F.spark_partition_id().alias(SALT_COLUMN)
    ).agg(F.count("*").alias("copies"))
    return deduped.drop(SALT_COLUMN)


def explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    repeats = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return rows.withColumn("copies", F.explode(repeats)).drop("copies")


def salt_join_inputs(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    sizes: DataFrame | None = None,
    *,
    count_now: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return both join inputs with a ``SALT_COLUMN`` to join on alongside ``keys``.

    Each hot key's ``rows`` are hashed on ``spread_by`` into as many salts as needed, and its ``lookup`` rows are
    replicated for each salt. ``sizes`` optionally provides precomputed row counts per key in ``members``.
    Only the 10,000 largest keys are broadcast, so no remaining key can hold more than 1/10,000 of the rows.

    ``count_now`` computes the hot keys eagerly. Otherwise every action on the join recomputes them, at worst per side.
    """
    spark = rows.sparkSession
    rows_per_salt = int(spark.conf.get(ROWS_PER_SALT_CONF, str(_DEFAULT_ROWS_PER_SALT)))
    sizes = (
        rows.groupBy(*keys).agg(F.count("*").alias("members"))
        if sizes is None
        else sizes
    )
    hot_keys = (
        sizes.filter(F.col("members") > rows_per_salt)
        .groupBy(*keys)
        .agg(F.max("members").alias("members"))
    )
    salts_needed = F.least(
        F.ceil(F.col("members") / rows_per_salt), F.lit(4 * get_parallelism(spark))
    ).cast("int")
    salt_counts = (
        hot_keys.orderBy(F.desc("members"), *keys)
        .limit(_MAX_SALTED_KEYS)
        .select(*keys, salts_needed.alias(_NUM_SALTS_COLUMN))
    )
    if count_now:
        salt_counts = spark.createDataFrame(salt_counts.toArrow(), salt_counts.schema)
    num_salts = F.coalesce(_NUM_SALTS_COLUMN, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(salt_counts), list(keys), "left")
            .withColumn(SALT_COLUMN, salt)
            .drop(_NUM_SALTS_COLUMN)
        )

    # Force a sort-merge join, because the broadcast size estimate would not account for the replicated rows.
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))).hint(
        "merge"
    )
    return add_salt(rows, F.pmod(F.hash(spread_by), num_salts)), replicated


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted on ``spread_by`` to distribute them across tasks. Reads ``rows`` twice."""
    salted, replicated = salt_join_inputs(rows, lookup, keys, spread_by)
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def salted_join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Run an inner salted join sized by the groups' ``members`` counts. Reads ``groups`` twice instead of ``rows``."""
    salted, replicated = salt_join_inputs(rows, groups, keys, spread_by, sizes=groups)
    return salted.join(replicated, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def with_group_min_and_size(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """Add each group's minimum ``value`` as ``leader`` and its row count as ``members``.

    Groups are aggregated and joined back per salt, which avoids skew even when one group contains every row.
    """
    salted = rows.withColumn(
        SALT_COLUMN, F.pmod(F.hash(value), F.lit(_NUM_GROUP_SALTS))
    )
    window = Window.partitionBy(key)
    partials = salted.groupBy(key, SALT_COLUMN).agg(
        F.min(value).alias("leader"), F.count("*").alias("members")
    )
    totals = partials.withColumns(
        {
            "leader": F.min("leader").over(window),
            "members": F.sum("members").over(window),
        }
    )
    return salted.join(totals, [key, SALT_COLUMN]).drop(SALT_COLUMN)
