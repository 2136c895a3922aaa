"""Schemas and readers for the corpus tables, and tokenizer path resolution."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trackside.sources.files import Folder
from trackside.sources.tables import get_input_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
}

_SMALL_TABLE_BYTES_PER_CORE = 2 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_input_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the documents or pages table. Small tables are repartitioned across all cores to avoid a single task."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, get_input_path(data_dir, name)).size()
        < num_cores * _SMALL_TABLE_BYTES_PER_CORE
    )
    return df.repartition(num_cores, df.columns[0]) if is_small else df


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
