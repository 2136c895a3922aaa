"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the other input tables.
All stages except the last preserve their input columns. See the operator docstrings for how each stage handles
nulls, empty text and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm import decontamination, line_dedup, packing, quality, simhash
from trackside.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from trackside.llm.tables import read_table, read_texts, tokenizer_path
from trackside.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or do not resemble those marked as good in ``labels``."""
    return quality.drop_low_quality(
        docs, quality.sample_trusted_docs(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line and passage, drop emptied documents, and recompute ``n_chars``."""
    return line_dedup.drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item, or 13 consecutive words from one."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and assign each chunk a position in a sequence. Use ``assemble_sequences`` to build the arrays."""
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.pack_chunks(chunks).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", remove_repeated_lines),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared work directory."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
