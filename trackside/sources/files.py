"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SUCCESS_MARKER = "_SUCCESS"
# Paths created by this process. These are the only paths it may delete.
_created_paths: set[str] = set()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read ``paths`` recursively, without partition discovery. Return an empty DataFrame if there are no paths."""
    return (
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if paths
        else create_empty_df(spark, schema)
    )


def write_noop(df: DataFrame) -> None:
    """Write a micro-batch to the noop sink, since stateful operators only advance when the batch is evaluated."""
    df.write.format("noop").mode("append").save()


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", text)


class Folder:
    """A path on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_mounted(self) -> bool:
        """Return whether this path is on a local or network mount, rather than HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def is_complete(self) -> bool:
        """Return whether this folder has the success marker of a completed ``write``."""
        return (self / _SUCCESS_MARKER).exists()

    def create(self) -> None:
        if not self.exists():
            self._system.mkdirs(self._hadoop_path)
            _created_paths.add(self.path)

    def write(self, df: DataFrame, *partition_cols: str, **options: object) -> None:
        """Write ``df`` as Parquet with a success marker, overwriting any partial output of an earlier attempt."""
        if not self.exists():
            _created_paths.add(self.path)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).options(**options)
        writer.parquet(self.path, "overwrite", list(partition_cols) or None)

    def write_text(self, text: str) -> None:
        """Atomically write a small text file to this path."""
        temp_file = Folder(
            self._spark, f"{self.path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
        _created_paths.add(self.path)

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        return sorted(path.split("/")[-1] for path in self._matches(f"{prefix}*"))

    def complete_names(self, prefix: str, marker: str = _SUCCESS_MARKER) -> list[str]:
        """Return the sorted names of the folders that start with ``prefix`` and contain the ``marker`` file."""
        return sorted(
            path.split("/")[-2] for path in self._matches(f"{prefix}*/{marker}")
        )

    def data_files(self) -> list[str]:
        """Return the names of the part files from a single write, in row order."""
        part_pattern = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")
        return sorted(
            self.names("part-"),
            key=lambda name: tuple(map(int, part_pattern.match(name).groups())),
        )

    def modified(self) -> datetime:
        return datetime.fromtimestamp(
            self._system.getFileStatus(self._hadoop_path).getModificationTime() / 1000,
            UTC,
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def move_to(self, target: "Folder") -> None:
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")
        _created_paths.discard(self.path)

    def discard(self) -> None:
        """Delete this path if this process created it. Other paths are left for their owners to clean up."""
        if self.path in _created_paths:
            self._system.delete(self._hadoop_path, True)
            _created_paths.discard(self.path)

    def _matches(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob, fetched from the JVM in bulk rather than one by one."""
        jvm = self._spark._jvm
        statuses = self._system.globStatus(
            Folder(self._spark, f"{escape_glob(self.path)}/{pattern}")._hadoop_path
        )
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\n")
            .splitlines()
        )
