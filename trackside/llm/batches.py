"""Helpers for running Python functions on executors over size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from trackside.functions.memory import reuse_freed_memory

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since kernels can need many times that much memory."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, str(_DEFAULT_BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting the batch size and skipping empty batches."""
    _limit_batch_size(df.sparkSession)

    def wrapper(batches: Batches) -> Batches:
        reuse_freed_memory()
        return func(batch for batch in batches if batch.num_rows)

    return df.mapInArrow(wrapper, schema)


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a vectorised UDF from a function that operates on Arrow arrays."""
    _limit_batch_size(SparkSession.active())

    def wrapper(*columns: pa.Array) -> pa.Array:
        reuse_freed_memory()
        return func(*columns)

    return F.arrow_udf(wrapper, return_type)


def _iter_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns), strict=True)


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each row's values. Structs are returned as tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_batch_udf(
        lambda *columns: pa.array(
            [func(*row) for row in _iter_rows(columns)], arrow_type
        ),
        return_type,
    )


def flat_map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and emit a row per result tuple, passing other columns through."""
    passthrough_schema = df.drop(*input_cols).schema
    output_schema = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(output_schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            results = [
                list(func(*row))
                for row in _iter_rows(batch[name] for name in input_cols)
            ]
            list_array = pa.array(results, pa.list_(arrow_type))
            passthrough = batch.select(passthrough_schema.names).take(
                list_array.value_parent_indices()
            )
            yield pa.record_batch(
                [*passthrough.columns, *list_array.flatten().flatten()],
                names=[*passthrough_schema.names, *output_schema.names],
            )

    return map_batches(
        df, process_batches, StructType([*passthrough_schema, *output_schema])
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and its offsets: each value's start, then the final end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
