"""A merge-on-read state table whose write cost scales with the size of the changes, not of the table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackside.sources.files import Folder, read_parquet

_RUN_PREFIX = "run="
_MAX_RUNS = 8


class _Run(NamedTuple):
    """The sequence numbers of the first and last load in a run folder, and the name of the last load."""

    first: int
    last: int
    load: str

    @classmethod
    def of_folder(cls, name: str) -> "_Run":
        load_range, _, load_id = name.removeprefix(_RUN_PREFIX).partition("_")
        return cls(*map(int, load_range.split("-")), load_id)


class MergeOnReadTable:
    """A table that reduces each load, appends it as a run, and merges the runs at read time.

    ``reduce_fn`` must return one row per key regardless of row order, so loads may arrive in any order. Loads may also
    be replayed if ``reduce_fn`` is idempotent. If it is not (e.g. a sum), name the loads and skip the ``last_load``.

    When there are too many runs, the newest are compacted, along with each older run that is at most twice their
    combined size, so a row is rewritten only a logarithmic number of times. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._reduce = reduce_fn

    def exists(self) -> bool:
        """Return whether any load has been merged."""
        return bool(self._runs())

    def last_load(self) -> str | None:
        """Return the name of the most recently merged load, or None if there is none."""
        return next((run.load for run in self._runs()), None)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join with ``near``, a DataFrame of key columns."""
        df = self._rows(self._runs())
        return self._reduced(
            df if near is None else df.join(near, near.columns, "semi")
        )

    def preview(self, changes: DataFrame) -> DataFrame:
        """Return the table with ``changes`` applied, without writing. Columns missing from ``changes`` are null."""
        return self._reduced(
            self._rows(self._runs()).unionByName(changes, allowMissingColumns=True)
        )

    def merge(self, changes: DataFrame, load_id: str = "") -> None:
        """Upsert ``changes``, evaluating them only once."""
        runs = self._runs()
        load_number = runs[0].last + 1 if runs else 0
        new_run = _Run(load_number, load_number, load_id)
        self._run_folder(new_run).write(
            self._reduced(changes.select(*self._schema.names))
        )
        if len(runs) >= _MAX_RUNS:
            self._compact([new_run, *runs])

    def _compact(self, runs: list[_Run]) -> None:
        # Runs superseded by the previous compaction were retained until now so that in-flight queries could finish.
        for run in set(self._complete_runs()) - set(runs):
            self._run_folder(run).discard()
        sizes = [self._run_folder(run).size() for run in runs]
        count = 2
        while count < len(runs) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        compacted_run = runs[0]._replace(first=runs[count - 1].first)
        self._run_folder(compacted_run).write(self._reduced(self._rows(runs[:count])))

    def _complete_runs(self) -> list[_Run]:
        return [
            _Run.of_folder(name) for name in self._folder.complete_names(_RUN_PREFIX)
        ]

    def _runs(self) -> list[_Run]:
        """Return the runs that have not been superseded by compaction, newest first."""
        runs = []
        for run in sorted(
            self._complete_runs(), key=lambda run: (-run.last, run.first)
        ):
            if not runs or run.last < runs[-1].first:
                runs.append(run)
        return runs

    def _run_folder(self, run: _Run) -> Folder:
        return (
            self._folder
            / f"{_RUN_PREFIX}{run.first}-{run.last}{run.load and '_'}{run.load}"
        )

    def _rows(self, runs: list[_Run]) -> DataFrame:
        return read_parquet(
            self._spark, [self._run_folder(run).path for run in runs], self._schema
        )

    def _reduced(self, df: DataFrame) -> DataFrame:
        return self._reduce(df).select(*self._schema.names)
