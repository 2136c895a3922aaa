"""A versioned Parquet table for upserts and for persisting streaming state between micro-batches."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.sources.files import Folder, read_parquet

_VERSION, _SHARD = "version=", "shard="
_NUM_SHARDS = 366
# A superseded version is retained for this many more writes, so that in-flight queries can finish.
_RETENTION_WRITES = 8


class VersionedTable:
    """A table where each write creates a new version, visible only once committed. Interrupted writes have no effect.

    If ``day`` is given, rows are partitioned into one shard per day, and shards are reused after a year. A load then
    reads and rewrites only the affected shards. The date must never change for a given key. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: Column | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._shard = (
            None
            if day is None
            else F.pmod(F.zeroifnull(F.unix_date(day)), F.lit(_NUM_SHARDS))
        )
        self._written: list[tuple[Folder, set[int]]] = []

    def last_load(self) -> str | None:
        """Return the name of the most recently committed load, or None if there is none."""
        return next((name.partition("_")[2] for name in self._versions()), None)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the shards for the days in ``near``."""
        remaining_shards = set(range(1 if self._shard is None else _NUM_SHARDS))
        paths = []
        if (
            near is not None
            and self._shard is not None
            and self.last_load() is not None
        ):
            remaining_shards = set(near.agg(F.collect_set(self._shard)).first()[0])
        for name in self._versions():
            shards = self._shards(self._folder / name) & remaining_shards
            paths += [
                f"{self._folder.path}/{name}/{self._shard_folder(shard)}"
                for shard in shards
            ]
            if not (remaining_shards := remaining_shards - shards):
                break
        return read_parquet(self._spark, paths, self._schema)

    def write(self, df: DataFrame, load_id: str) -> None:
        """Overwrite the shards present in ``df``, or the whole table if it is not partitioned by day."""
        version_number = (
            next(
                (
                    int(name.removeprefix(_VERSION).partition("_")[0])
                    for name in self._versions()
                ),
                0,
            )
            + 1
        )
        version = self._folder / f"{_VERSION}{version_number:012d}_{load_id}"
        df = df.select(*self._schema.names)
        if self._shard is None:
            version.write(df)
        else:
            version.write(
                df.withColumn("shard", self._shard).hint("rebalance", "shard"), "shard"
            )
        self._written.append((version, self._shards(version)))
        self._remove_replaced()

    def merge(
        self,
        changes: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        load_id: str,
    ) -> None:
        """Upsert ``changes``. ``reduce_fn`` takes their union with the current rows and returns one row per key."""
        self.write(reduce_fn(self.read(near=changes).unionByName(changes)), load_id)

    def _versions(self) -> Iterator[str]:
        """Return the names of the committed versions, newest first."""
        return reversed(self._folder.complete_names(_VERSION))

    def _shards(self, version: Folder) -> set[int]:
        return (
            {0}
            if self._shard is None
            else {int(name.removeprefix(_SHARD)) for name in version.names(_SHARD)}
        )

    def _shard_folder(self, shard: int) -> str:
        return "" if self._shard is None else f"{_SHARD}{shard}"

    def _remove_replaced(self) -> None:
        """Delete this instance's superseded versions that are past retention. Versions from earlier runs are kept."""
        superseded_shards: set[int] = set()
        for version, shards in reversed(self._written[:-_RETENTION_WRITES]):
            if shards <= superseded_shards:
                version.discard()
                self._written.remove((version, shards))
            superseded_shards |= shards
