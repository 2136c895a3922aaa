"""Synthetic text and tables for the tests. None of the text comes from real documents."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ba ko mi ra ten sul or ni ve lo qua pe".split()
# Names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "key found result place cut hash members host page piece part rank _salt template a.b".split()


def prose(seed: int, n_words: int = 60, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def table(spark, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    arrays = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(columns.items())
    }
    return spark.createDataFrame(pa.table(arrays)).coalesce(2)


def documents(spark, rows: list[tuple], id_col: str = "doc_id") -> DataFrame:
    return table(spark, rows, **{id_col: pa.int64(), "text": pa.string()})


def pages(spark, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with conflicting names, each holding its own name, plus a non-comparable map column."""
    literal_cols = {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_names)}
    return df.withColumns(
        {
            **literal_cols,
            "tags": F.create_map(F.lit("kind"), F.lit(None).cast("string")),
        }
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def stored(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


# Covers null and blank text, null and duplicate IDs, duplicate rows and text, unusual characters and very long text.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (None, None),
    (None, prose(1)),
    (None, prose(2)),
    (4, prose(3)),
    (4, prose(3)),
    (4, prose(4)),
    (5, prose(2)),
    (-(2**63), "one"),
    (2**63 - 1, "Two WORDS"),
    (6, "É é ẞ İ 😀😀 漢字。 \x00 \x1c\x85 á <|endoftext|> it's 12.5%"),
    (7, prose(5, 40_000)),
]
