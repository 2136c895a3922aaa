"""Bayesian language identification for web pages, using their text and metadata.

    P(language | page)  ~  P(text | language) x P(declared tag | language) x P(language | host)

The text likelihood is a multinomial over hashed byte trigrams. The other factors are estimated from the input pages by
summing their text-based probabilities per declared tag, which measures each tag's reliability, and per host. Priors are
smoothed hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD towards its country's
language and the corpus distribution. The text likelihood dominates for long texts; short ones rely on tag and host.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm.addresses import extract_domain, extract_host, extract_tld
from trackside.llm.batches import Batches, flat_map_rows, map_batches
from trackside.llm.documents import let, text_column
from trackside.llm.markup import ParsedPage
from trackside.operators.groups import salted_join_groups
from trackside.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_UNIFORM_WEIGHT = 0.01
# Overlapping trigrams are correlated, so each counts as a fraction of an independent observation.
_TRIGRAM_WEIGHT = 0.25
# The parent prior's weight as a pseudo-count of pages, and the assumed accuracy of declared tags and TLDs.
_SMOOTHING_PAGES = 5.0
_PRIOR_ACCURACY = 0.8
# Country-code TLDs with a single dominant language.
_COUNTRY_TLDS = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}


def _trigram_buckets(text: str) -> np.ndarray:
    data = np.frombuffer(
        f" {text.lower()} ".replace("\n", " ").encode(), np.uint8
    ).astype(np.uint32)
    return (
        data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    ) * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS


@dataclass(frozen=True)
class LanguageModel:
    """Trigram model holding the sorted ``languages`` and the log probability of each hash bucket per language."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray:
        """Return the weighted log likelihood of ``text`` for each language, shifted so that the maximum is zero."""
        buckets, counts = np.unique(_trigram_buckets(text), return_counts=True)
        totals = _TRIGRAM_WEIGHT * (
            counts[:, None] * self.log_probabilities[buckets]
        ).sum(axis=0)
        return totals - totals.max()

    def evidence(self, html: str) -> Iterator[tuple]:
        """Yield the page's declared primary language subtag, whether it has text, and the text's log likelihoods."""
        page = ParsedPage(html)
        text = " ".join(event.text for event in page.events if event.text)
        declared_tag = (
            (page.language or "")
            .replace("_", "-")
            .replace(",", "-")
            .split("-")[0]
            .strip()
        )
        yield declared_tag or None, bool(text), self.log_likelihoods(text)


def _count_trigrams(batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for batch in batches:
        buckets_by_language = defaultdict(list)
        for language, text in zip(
            batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            buckets_by_language[language].append(_trigram_buckets(text))
        for language, buckets in buckets_by_language.items():
            counts[language] += np.bincount(
                np.concatenate(buckets), minlength=2**_BUCKET_BITS
            )
    for language, totals in counts.items():
        buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": totals[buckets],
            }
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a trigram model on each ``text`` with a non-null ``lang``. With no labels, the only language is ``und``."""
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", text_column().alias("text")
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"the documents are labelled with more than {MAX_LANGUAGES} languages"
        )
    partial_counts = map_batches(
        labelled, _count_trigrams, "lang string, bucket long, count long"
    )
    labels, buckets, totals = (
        partial_counts.groupBy("lang", "bucket").sum("count").toArrow().columns
    )
    counts = np.zeros((2**_BUCKET_BITS, max(len(languages), 1)))
    counts[buckets.to_numpy(), np.searchsorted(languages, labels.to_pylist())] = (
        totals.to_numpy()
    )
    smoothed = (1 - _UNIFORM_WEIGHT) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + _UNIFORM_WEIGHT / len(counts)
    return LanguageModel(
        languages or [UNDETERMINED], np.log(smoothed).astype(np.float32)
    )


def _normalised(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _sum_votes(df: DataFrame, keys: Sequence[str], num_languages: int) -> DataFrame:
    """Group by ``keys``, summing ``votes`` per language and counting rows as ``members``."""
    votes = F.array(*(F.sum(F.col("votes")[index]) for index in range(num_languages)))
    return materialize(
        df.groupBy(*keys).agg(votes.alias("votes"), F.count("*").alias("members"))
    )


def _propagate_priors(
    children: DataFrame, parents: DataFrame, join_key: str, salt_by: Column | str
) -> DataFrame:
    """Compute each child's leave-one-out ``prior`` by updating its parent's prior with only its siblings' votes."""
    parent_stats = parents.select(
        join_key, "members", F.col("votes").alias("all_votes"), "prior"
    )
    sibling_votes = F.zip_with(
        "all_votes", "votes", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    prior = _normalised(
        F.zip_with(
            sibling_votes,
            "prior",
            lambda votes, parent_prior: votes + _SMOOTHING_PAGES * parent_prior,
        )
    )
    return salted_join_groups(children, parent_stats, [join_key], salt_by).withColumn(
        "prior", prior
    )


def _lookup(
    mapping: dict[str, np.ndarray], key_col: str, default: np.ndarray
) -> Column:
    """Map each value of ``key_col`` to its array in ``mapping``, falling back to ``default``."""

    def to_array_literal(values: np.ndarray) -> Column:
        return F.expr(f"array({', '.join(f'{value!r}D' for value in values.tolist())})")

    cases = (
        F.when(F.col(key_col) == key, to_array_literal(values))
        for key, values in mapping.items()
    )
    return F.coalesce(*cases, to_array_literal(default))


def _tag_likelihoods(
    votes_by_tag: dict[str, np.ndarray], languages: Sequence[str]
) -> dict[str, np.ndarray]:
    """Estimate the smoothed P(declared tag | language) for each tag."""
    prior = _PRIOR_ACCURACY * np.eye(len(languages)) + (1 - _PRIOR_ACCURACY) / len(
        languages
    )
    observed = np.array(
        [votes_by_tag.get(tag, np.zeros(len(languages))) for tag in languages]
    )
    counts = observed + _SMOOTHING_PAGES * prior
    return dict(zip(languages, counts / counts.sum(axis=0), strict=True))


def _with_host_priors(
    evidence: DataFrame, languages: Sequence[str], corpus_prior: np.ndarray
) -> DataFrame:
    """Aggregate votes by host, domain and TLD, then propagate the priors back down to each page."""
    num_languages = len(languages)
    tld_priors = {
        tld: _PRIOR_ACCURACY * one_hot + (1 - _PRIOR_ACCURACY) * corpus_prior
        for language, one_hot in zip(languages, np.eye(num_languages), strict=True)
        for tld in _COUNTRY_TLDS.get(language, "").split()
    }
    hosts = _sum_votes(evidence, ["host"], num_languages).withColumn(
        "domain", extract_domain(F.col("host"))
    )
    domains = _sum_votes(hosts, ["domain"], num_languages).withColumn(
        "suffix", extract_tld(F.col("domain"))
    )
    parents = _sum_votes(domains, ["suffix"], num_languages).withColumn(
        "prior", _lookup(tld_priors, "suffix", corpus_prior)
    )
    for children, child_key, parent_key in (
        (domains, "domain", "suffix"),
        (hosts, "host", "domain"),
    ):
        child_priors = _propagate_priors(
            children.withColumnRenamed("members", "own_members"),
            parents,
            parent_key,
            child_key,
        )
        parents = materialize(
            child_priors.select(
                child_key, F.col("own_members").alias("members"), "votes", "prior"
            )
        )
    return _propagate_priors(evidence, parents, "host", F.hash("page_id", "url"))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each page's ``page_id``, ``url``, most likely ``lang`` and its probability as ``confidence``.

    The individual signals are also returned: ``text_lang`` from the text alone, ``declared_lang`` from the markup, and
    ``host_lang`` from the host's other pages.

    Ties are broken alphabetically. Tags unknown to the model do not affect the prediction. Pages without a URL share
    one empty host. Pages with no text, known tag or URL get the language ``und`` and a null confidence. Duplicate rows
    each contribute to the estimates and each get a result. Other columns are ignored, and an empty input produces an
    empty result.
    """
    languages = list(model.languages)
    num_languages = len(model.languages)
    host = F.coalesce(extract_host(F.col("url")), F.lit("")).alias("host")
    output_ddl = "declared string, has_text boolean, log_likelihoods array<double>"
    parsed_pages = flat_map_rows(
        pages.select("page_id", "url", host, text_column("html").alias("html")),
        ["html"],
        model.evidence,
        output_ddl,
    )
    votes = _normalised(F.transform("log_likelihoods", lambda value: F.exp(value)))
    tag = F.when(F.col("declared").isin(languages), F.col("declared"))
    evidence = materialize(
        parsed_pages.withColumns({"votes": votes, "tag": tag}).drop("log_likelihoods")
    )

    votes_by_tag = {
        row.tag: np.array(row.votes)
        for row in _sum_votes(evidence, ["tag"], num_languages).collect()
    }
    corpus_votes = sum(votes_by_tag.values(), np.ones(num_languages))
    tag_likelihoods = _lookup(
        _tag_likelihoods(votes_by_tag, languages), "tag", np.ones(num_languages)
    )
    metadata_weights = F.zip_with(
        "prior", tag_likelihoods, lambda prior, likelihood: prior * likelihood
    )
    posterior = _normalised(
        F.zip_with(
            "votes", metadata_weights, lambda likelihood, weight: likelihood * weight
        )
    )

    def argmax_language(scores_col: str) -> Column:
        return F.element_at(
            F.lit(languages),
            F.array_position(scores_col, F.array_max(scores_col)).cast("int"),
        )

    has_evidence = F.col("has_text") | F.col("tag").isNotNull() | (F.col("host") != "")
    scored_pages = _with_host_priors(
        evidence, languages, corpus_votes / corpus_votes.sum()
    ).withColumn("posterior", posterior)
    return scored_pages.select(
        "page_id",
        "url",
        F.when(has_evidence, argmax_language("posterior"))
        .otherwise(UNDETERMINED)
        .alias("lang"),
        F.when(has_evidence, F.round(F.array_max("posterior"), 6)).alias("confidence"),
        F.when(F.col("has_text"), argmax_language("votes")).alias("text_lang"),
        F.col("declared").alias("declared_lang"),
        argmax_language("prior").alias("host_lang"),
    )
