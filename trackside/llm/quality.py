"""Quality filtering with count-based heuristics and similarity to trusted texts. Runs entirely in Spark's JVM.

Unigrams and bigrams are hashed into buckets, as in importance resampling (Xie et al. 2023). One multinomial over the
buckets is fitted on trusted texts and another on the raw corpus. A document's score is its mean log-likelihood ratio
per feature: near or above zero if it resembles the trusted texts, and well below if its features are rare in them.
"""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm.documents import let, text_column, with_struct_fields

NUM_BUCKETS = 2**16
MIN_SCORE = -0.5
MAX_TRUSTED_DOCS = 200_000

# Character classes list each character explicitly, which Java matches much faster than ranges.
_WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PUNCTUATION_PATTERN = (
    "[" + "".join(f"\\{char}" for char in string.punctuation) + r"\t\n\x0B\f\r]+"
)
_MIN_WORDS = 10
_WINDOW_WORDS = 5
_MAX_REPEAT_PERCENT = 20
# Log ratios are stored as fixed-point integers at this scale, so scores are reproducible across machines.
_UNITS_PER_NAT = 1000


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def hash_ngram(_: Column, start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(_WINDOW_WORDS)))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, index - 1)["hash"],
                F.get(sorted_ngrams, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW_WORDS))
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    num_ngrams = F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    return let(
        F.transform(F.array_repeat(F.lit(True), num_ngrams), hash_ngram),
        count_from_hashes,
    )


def base_counts(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""

    def compute_counts(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.size(_matches(text, _SYMBOL_PATTERN)),
            "n_dup_lines": let(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
                _count_duplicates,
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    return let(_matches(text, _WORD_PATTERN), compute_counts)


def feature_hashes(text: Column) -> Column:
    """Return unigram and bigram hashes. Tokens are case-sensitive, and a run of punctuation counts as one token."""

    def append_bigrams(hashes: Column) -> Column:
        return F.concat(
            hashes,
            F.transform(
                hashes, lambda value, index: F.hash(value, F.get(hashes, index + 1))
            ),
        )

    tokens = F.array_remove(
        F.split(F.regexp_replace(text, _PUNCTUATION_PATTERN, " $0 "), " "), ""
    )
    return let(F.transform(tokens, lambda token: F.hash(token)), append_bigrams)


def sample_trusted_docs(
    docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED_DOCS
) -> DataFrame:
    """Sample documents labelled high quality and not flagged as toxic, selecting up to ``max_trusted`` IDs by hash."""
    trusted_ids = (
        labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
        .select("doc_id")
        .distinct()
    )
    return docs.join(
        F.broadcast(trusted_ids.orderBy(F.xxhash64("doc_id")).limit(max_trusted)),
        "doc_id",
        "left_semi",
    )


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, num_buckets: int = NUM_BUCKETS
) -> list[int]:
    """Return each bucket's log probability ratio of ``trusted_docs`` to ``raw_docs``, in thousandths of a nat.

    Both distributions are mixed with the uniform distribution at the same weight, equivalent to add-one smoothing of
    the trusted counts. Sparse buckets therefore have a log ratio near zero, as do all buckets without trusted texts.
    """

    def extract_features(docs: DataFrame, is_trusted: bool) -> DataFrame:
        hashes = docs.select(F.explode(feature_hashes(text_column())).alias("hash"))
        return hashes.select(
            F.lit(is_trusted).alias("trusted"),
            F.pmod("hash", F.lit(num_buckets)).alias("bucket"),
        )

    counts = {True: [0] * num_buckets, False: [0] * num_buckets}
    features = extract_features(raw_docs, False).union(
        extract_features(trusted_docs, True)
    )
    for is_trusted, bucket, count in (
        features.groupBy("trusted", "bucket").count().collect()
    ):
        counts[is_trusted][bucket] = count
    scale = sum(counts[True]) / max(sum(counts[False]), 1)
    ratios = (
        (n_trusted + 1) / (scale * n_raw + 1)
        for n_trusted, n_raw in zip(counts[True], counts[False], strict=True)
    )
    return [round(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]


def _score(text: Column, log_ratios: Sequence[int]) -> Column:
    # The optimizer constant-folds this expression. An array of literals would need one JVM call per bucket.
    lookup_table = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast(
        "array<long>"
    )

    def mean_log_ratio(hashes: Column) -> Column:
        num_buckets = F.lit(len(log_ratios))
        total = F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda acc, value: acc + lookup_table[F.pmod(value, num_buckets)],
        )
        return total / F.greatest(F.size(hashes), F.lit(1)) / _UNITS_PER_NAT

    return let(feature_hashes(text), mean_log_ratio)


def _fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < _MIN_WORDS) | (
        100 * n_repeat_words > _MAX_REPEAT_PERCENT * n_words
    )


def assess_quality(
    docs: DataFrame, trusted_docs: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the ``base_counts`` fields, ``base_failed``, ``score`` (in nats) and a ``kept`` flag to every row.

    A text fails the base rules if it has fewer than ten words, or if repeated 5-grams cover more than 20% of its words.
    It is kept if it passes the base rules and scores at least ``min_score``.

    Null or empty texts get zero counts and a zero score, and fail. Only ``text`` is read, so IDs may be null, and
    duplicate rows are counted and assessed individually. If ``trusted_docs`` is empty, only the base rules apply.
    Existing columns with the same names as the outputs are overwritten. Empty input returns an empty DataFrame.
    """
    score = _score(text_column(), fit_log_ratios(trusted_docs, docs))
    base_failed = _fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))
    scored = with_struct_fields(docs, let(text_column(), base_counts)).withColumns(
        {"base_failed": base_failed, "score": score}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= min_score)
    )


def drop_low_quality(
    docs: DataFrame, trusted_docs: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows that ``assess_quality`` would keep, preserving the input schema. Texts are not shuffled."""
    base_failed = let(
        let(text_column(), base_counts),
        lambda counts: _fails_base_rules(counts["n_words"], counts["n_repeat_words"]),
    )
    return docs.filter(
        ~base_failed
        & (_score(text_column(), fit_log_ratios(trusted_docs, docs)) >= min_score)
    )
