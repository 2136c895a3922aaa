"""Input table readers, and output tables that are written incrementally in named loads."""

import json
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackside.schemas import INPUT_TABLES, OUTPUT_TABLES
from trackside.sources.database import DatabaseTable
from trackside.sources.files import Folder, write_noop, read_parquet

_LOAD, _DAY, _REVISION = "load=", "day=", "@"
_MANIFEST = "_loads.json"


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name`` in ``data_dir``. It may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(get_input_path(data_dir, name))


def read_flat_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored vehicle positions and stop updates."""
    return read_input(spark, data_dir, "vehicle_positions"), read_input(
        spark, data_dir, "stop_updates"
    )


def _get_latest_revisions(names: Sequence[str]) -> dict[str, str]:
    """Map each base name to the folder name of its latest revision. ``names`` must be sorted."""
    return {name.partition(_REVISION)[0]: name for name in names}


class ParquetTable:
    """A table with one folder per load, and one folder per day for compacted loads.

    A folder is visible only once committed and is immutable afterwards, so readers see every row exactly once, even
    after a failure. Pre-existing files are also read, with nulls for any missing columns.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._manifests: dict[str, dict[str, int]] = {}

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._folder.create()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append the table's columns from ``df``, unless ``load_id`` has already been committed."""
        if self.has(load_id):
            write_noop(df)
        else:
            self.load_folder(load_id).write(df.select(*self._schema.names))

    def replace(self, df: DataFrame, load_id: str) -> None:
        """Atomically replace a load with a new revision, retaining the previous one for in-flight queries."""
        previous_revisions = self._folder.complete_names(f"{_LOAD}{load_id}{_REVISION}")
        self._next_revision(f"{_LOAD}{load_id}").write(df.select(*self._schema.names))
        for name in previous_revisions[:-1]:
            (self._folder / name).discard()

    def has(self, load_id: str) -> bool:
        """Return whether ``load_id`` was fully appended, even if it has since been compacted."""
        return self.load_folder(load_id).is_complete() or any(
            load_id in manifest for manifest in self.days().values()
        )

    def loads(self) -> list[str]:
        """Return the sorted names of the fully appended loads that have not been compacted."""
        appended = (
            name
            for name in self._current()
            if name.startswith(_LOAD) and _REVISION not in name
        )
        return [name.removeprefix(_LOAD) for name in appended]

    def next_load(self) -> str:
        """Return the next load name for a table with sequentially numbered loads."""
        return f"{len(self.loads()):09d}"

    def days(self) -> dict[str, Mapping[str, int]]:
        """Return the row count per load for each compacted day."""
        return {
            day.removeprefix(_DAY): self._manifest(name)
            for day, name in self._day_folders().items()
        }

    def read(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, or the whole table by default."""
        return self._read(
            self._current()
            if load_ids is None
            else [f"{_LOAD}{load_id}" for load_id in load_ids]
        )

    def read_day(self, day: str) -> DataFrame:
        """Read the rows compacted so far for ``day``."""
        return self._read(
            [name for key, name in self._day_folders().items() if key == f"{_DAY}{day}"]
        )

    def load_folder(self, load_id: str) -> Folder:
        return self._folder / f"{_LOAD}{load_id}"

    def new_day_folder(self, day: str) -> Folder:
        """Return a new revision folder for all rows of ``day``. Readers ignore it until ``commit_day``."""
        return self._next_revision(f"{_DAY}{day}")

    def commit_day(self, folder: Folder, row_counts_by_load: Mapping[str, int]) -> None:
        """Atomically commit ``folder``, superseding the day's previous revision and the listed loads."""
        (folder / _MANIFEST).write_text(json.dumps(row_counts_by_load))

    def superseded(self) -> list[Folder]:
        """Return the committed folders that are no longer current. They can be deleted once in-flight queries end."""
        committed = {
            *self._folder.complete_names(_LOAD),
            *self._folder.complete_names(_DAY, _MANIFEST),
        }
        return [
            self._folder / name for name in sorted(committed - set(self._current()))
        ]

    def register(self, name: str) -> None:
        """Register the current snapshot as the SQL view ``name``, backed by a catalog table over all the files."""
        catalog = self._spark.catalog
        files_table = f"{name}_files"
        self.create()
        if not catalog.tableExists(files_table):
            catalog.createTable(
                files_table,
                self._folder.path,
                "parquet",
                self._schema,
                recursiveFileLookup="true",
            )
        current_entries = ", ".join(
            f"'{quote(entry, safe='=@')}'" for entry in ("", *self._current())
        )
        catalog.refreshTable(files_table)
        folder_expr = f"regexp_extract(_metadata.file_path, '/((?:{_LOAD}|{_DAY})[^/]+)/[^/]+$', 1)"
        # Use ALTER on an existing view, since replacing it would briefly drop it.
        ddl_command = "ALTER" if catalog.tableExists(name) else "CREATE"
        self._spark.sql(
            f"{ddl_command} VIEW {name} AS SELECT * FROM {files_table} WHERE {folder_expr} IN ({current_entries})"
        )

    def _current(self) -> list[str]:
        """Return the names of the entries in the current snapshot."""
        # List loads before days, so a compaction that commits in between supersedes its loads instead of being missed.
        loads = _get_latest_revisions(self._folder.complete_names(_LOAD)).values()
        days = self._day_folders().values()
        compacted = {
            f"{_LOAD}{load_id}" for name in days for load_id in self._manifest(name)
        }
        unmanaged = (
            name
            for name in self._folder.names()
            if not name.startswith((_LOAD, _DAY, "_", "."))
        )
        return [*unmanaged, *days, *(name for name in loads if name not in compacted)]

    def _day_folders(self) -> dict[str, str]:
        return _get_latest_revisions(self._folder.complete_names(_DAY, _MANIFEST))

    def _manifest(self, name: str) -> dict[str, int]:
        if name not in self._manifests:
            self._manifests[name] = json.loads(
                (self._folder / name / _MANIFEST).read_text()
            )
        return self._manifests[name]

    def _next_revision(self, base_name: str) -> Folder:
        revisions = (
            int(name.partition(_REVISION)[2])
            for name in self._folder.names(f"{base_name}{_REVISION}")
        )
        return (
            self._folder / f"{base_name}{_REVISION}{max(revisions, default=0) + 1:09d}"
        )

    def _read(self, names: Sequence[str]) -> DataFrame:
        return read_parquet(
            self._spark, [f"{self._folder.path}/{name}" for name in names], self._schema
        )


def is_database(target: str) -> bool:
    """Return whether ``target`` is a JDBC URL rather than a folder."""
    return target.startswith("jdbc:")


def open_table(
    spark: SparkSession, target: str, name: str, schema: StructType | None = None
) -> ParquetTable | DatabaseTable:
    """Open table ``name`` in ``target``, a folder or JDBC URL. ``schema`` defaults to the declared output schema."""
    schema = schema or OUTPUT_TABLES[name]
    if is_database(target):
        return DatabaseTable(spark, target, name, schema)
    return ParquetTable(spark, f"{target}/{name}", schema)
