"""Shared helpers for building document keys and adding result columns without affecting other columns.

A document is a row with an integer ``doc_id`` and a ``text``. Both are nullable and IDs need not be unique, so results
are joined on a composite key. Rows with the same ID and text are the same document and get the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(id_col: str = "doc_id") -> Column:
    """Build a non-null composite key that identifies a document and sorts by ID, with null IDs last."""
    doc_id = F.col(id_col).cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        F.coalesce(doc_id, F.xxhash64("text")).alias("id"),
        F.hash("text").alias("variant"),
    )


def id_of(key: Column) -> Column:
    """Extract the original ID from a ``document_key``."""
    return F.when(~key["unnamed"], key["id"])


def text_column(name: str = "text") -> Column:
    """Return a text column with nulls mapped to empty strings and invalid UTF-8 to the replacement character."""
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def utf8_bytes(name: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(name, F.lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of ``struct_expr`` to ``df`` as a top-level column, overwriting any column with the same name."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct_expr)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the struct fields returned by ``build_output`` as columns.

    ``build_output`` receives the matching row as a struct, or null if there is no match. ``results`` must have at most
    one row per ``key``.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    result_structs = results.select(
        F.col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, document_key()).join(
        result_structs, key_col, "left"
    )
    # Derive doc_id from the key to keep it out of the shuffle, so other joins on the texts can reuse the exchange.
    joined = joined.withColumn(
        "doc_id", id_of(F.col(key_col)).cast(docs.schema["doc_id"].dataType)
    )
    return with_struct_fields(joined, build_output(F.col(result_col))).drop(
        key_col, result_col
    )
