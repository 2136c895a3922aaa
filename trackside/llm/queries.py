"""Predefined queries that run each operator with its default settings on a full corpus table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    main_text,
    packing,
    quality,
    simhash,
    suffix_dedup,
    token_counts,
)
from trackside.llm.documents import utf8_bytes
from trackside.llm.tables import read_table, read_texts, tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
END_OF_DOCUMENT = 1


def _removed_span_metrics() -> tuple[Column, Column]:
    total_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return total_removed.alias("n_removed"), F.size("removed").cast("long").alias(
        "n_spans"
    )


def _byte_count() -> Column:
    return F.length(utf8_bytes()).cast("long").alias("n_bytes")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's template boilerplate."""
    extracted = main_text.extract_main_text(read_texts(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from a model trained on the documents and the page's markup, suffix and host."""
    model = language.train_language_model(read_texts(spark, data_dir))
    return language.identify_languages(read_texts(spark, data_dir, "pages"), model)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the location and similarity of each match."""
    scanned = licenses.scan_licenses(read_texts(spark, data_dir))
    return scanned.select(
        "doc_id",
        F.sort_array(F.array_distinct("findings.license")).alias("licenses"),
        "findings",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its connected component (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and report each document's removed spans."""
    deduplicated = line_dedup.dedup_lines(read_texts(spark, data_dir))
    return deduplicated.select("doc_id", "text", *_removed_span_metrics(), "removed")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, returning each chunk's position and token ID checksum."""
    chunks = packing.tokenize_and_chunk(
        read_texts(spark, data_dir), tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(checksummed)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a hash of the remainder."""
    deduplicated = suffix_dedup.remove_repeated_strings(read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        _byte_count(),
        *_removed_span_metrics(),
        F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item or 13 consecutive words of it, and list the items."""
    docs = read_texts(spark, data_dir)
    flagged = decontamination.flag_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "coverage", "item_ids")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counted = token_counts.count_tokens(
        read_texts(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counted.select(
        "doc_id",
        _byte_count(),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, ``kept`` flag and score against the documents labelled high quality."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    trusted_docs = quality.sample_trusted_docs(
        docs, read_table(spark, data_dir, "labels")
    )
    assessed = quality.assess_quality(docs, trusted_docs)
    return assessed.select(*assessed.drop("text", "score").columns, "score")
