"""Tests for language identification: held-out accuracy of the text model, and each additional signal in isolation."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import records
from tests.llm.made_up import pages, prose, stored, table, with_conflicting_columns
from trackside.llm import queries
from trackside.llm.addresses import extract_domain, extract_host
from trackside.llm.language import identify_languages, train_language_model
from trackside.llm.tables import read_table

SYLLABLES = {
    "de": ["sch", "ung", "ei"],
    "en": ["th", "ing", "ow"],
    "fr": ["eau", "qué", "oi"],
}


def make_labelled_df(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


def page(language, seed=0, declared=None):
    lang_attr = f' lang="{declared}"' if declared else ""
    return f"<html{lang_attr}><nav>{prose(1, 300, SYLLABLES['en'])}</nav><p>{prose(seed, 40, SYLLABLES[language])}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, prose(0, 500, syllables))
        for language, syllables in SYLLABLES.items()
    ]
    return train_language_model(
        make_labelled_df(spark, [*rows, (None, "unlabelled"), ("en", None)])
    )


def test_held_out_accuracy_on_full_documents_and_short_snippets(spark, sample_dir):
    trained_model = train_language_model(
        read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    )
    held_out = [doc for doc in stored(sample_dir) if doc["doc_id"] % 2]
    for text_slice, min_accuracy in (slice(None), 0.97), (slice(150, 210), 0.9):
        samples = [
            (doc["text"][text_slice], doc["lang"])
            for doc in held_out
            if doc["text"][text_slice]
        ]
        correct = [
            trained_model.languages[trained_model.log_likelihoods(text).argmax()]
            == language
            for text, language in samples
        ]
        assert sum(correct) >= min_accuracy * len(correct)


def test_query_matches_language_in_url_path(spark, sample_dir):
    predictions = records(queries.page_languages(spark, sample_dir))
    assert len(predictions) == len(stored(sample_dir, "pages"))
    assert sum(
        row["lang"] == row["url"].split("/")[3] for row in predictions
    ) >= 0.98 * len(predictions)


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    context_rows = [
        (0, f"http://site{seed}.com/", page("en", seed, "en")) for seed in range(30)
    ]
    context_rows += [
        (0, "http://blog.maison.com/", page("fr", seed)) for seed in range(8)
    ]
    context_rows += [
        (0, "http://haus.maison.com/", page("de", seed)) for seed in range(6)
    ]
    cases = {
        1: ("http://blog.maison.com/", page("de", declared="fr"), "de"),
        2: ("http://new.org/", "<html lang=fr-CA>", "fr"),
        3: ("http://haus.maison.com/", "<p>2024", "de"),
        4: ("http://shop.maison.com/", "<p>2024", "fr"),
        5: ("http://neu.de/", "<p>2024", "de"),
        6: ("http://new.net/", "<html lang=tlh><p>2024", "en"),
    }
    rows = context_rows + [
        (page_id, url, markup) for page_id, (url, markup, _) in cases.items()
    ]
    predictions = {
        row["page_id"]: row
        for row in records(identify_languages(pages(spark, rows), model))
    }
    assert {page_id: predictions[page_id]["lang"] for page_id in cases} == {
        page_id: language for page_id, (*_, language) in cases.items()
    }
    assert [
        predictions[1][name] for name in ("text_lang", "declared_lang", "host_lang")
    ] == ["de", "fr", "fr"]
    assert predictions[1]["confidence"] > 0.99 > predictions[3]["confidence"] > 1 / 3


def test_downweights_lang_attribute_shared_by_all_pages(spark, model):
    rows = [
        (0, f"http://{language}.com/", page(language, seed, "en"))
        for language in ("de", "en")
        for seed in range(40)
    ]
    predictions = identify_languages(
        pages(spark, [*rows, (1, "http://de.com/", "<html lang=en>")]), model
    )
    assert predictions.filter("page_id = 1").first().lang == "de"


def test_handles_edge_case_rows(spark, model):
    long_page = f"<p>{prose(1, 40_000, SYLLABLES['de'])}"
    rows = [
        (None, None, None),
        (1, "", ""),
        *[(2, None, page("fr"))] * 2,
        (3, "http://[::1]:80/", long_page),
    ]
    predictions = records(
        identify_languages(
            with_conflicting_columns(pages(spark, rows), "lang", "votes"), model
        ).orderBy("page_id")
    )
    assert [row["lang"] for row in predictions] == ["und", "und", "fr", "fr", "de"]
    assert [row["confidence"] for row in predictions] == [None, None, 1.0, 1.0, 1.0]


def test_handles_empty_inputs(spark, model):
    assert identify_languages(pages(spark, []), model).isEmpty()
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert (
        identify_languages(pages(spark, [(1, "http://a.de", page("de"))]), empty_model)
        .first()
        .lang
        == "und"
    )


def test_extracts_host_and_domain(spark):
    urls = [
        "HTTPS://user@News.Example.co.uk.:81/a?b",
        "example.org/x",
        "http://localhost#a",
        "",
        None,
    ]
    host = extract_host(F.col("url"))
    actual = (
        table(spark, [*zip(urls)], url=pa.string())
        .select(host, extract_domain(host))
        .collect()
    )
    expected_non_null = [
        ("news.example.co.uk", "example.co.uk"),
        ("example.org",) * 2,
        ("localhost",) * 2,
    ]
    assert list(map(tuple, actual)) == [*expected_non_null, (None, None), (None, None)]
