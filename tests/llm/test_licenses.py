"""Tests for license scanning. The notices in this file are synthetic test data and do not license anything."""

import pytest

from tests.comparing import records
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)
from trackside.llm import queries
from trackside.llm.license_texts import TEMPLATES
from trackside.llm.licenses import LicenseScanner, scan_licenses

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def names(findings):
    return [finding[0] for finding in findings]


def test_query_finds_expected_licenses_in_sample_documents(spark, sample_dir):
    actual = {
        row["doc_id"]: row["licenses"]
        for row in records(queries.document_licenses(spark, sample_dir))
    }
    docs = stored(sample_dir)
    assert actual == {
        doc["doc_id"]: [name for name, text in NOTICES.items() if text in doc["text"]]
        for doc in docs
    }
    assert any(actual.values())


def test_distinguishes_similar_templates_regardless_of_formatting(scanner):
    for seed, (name, license_text) in enumerate(TEMPLATES):
        comment_body = "\n * ".join(license_text.upper().split())
        for text in (
            license_text,
            f"{prose(seed)}. {license_text}. {prose(-seed)}",
            f"/*\n * {comment_body}\n */",
        ):
            assert names(scanner.scan(text)) == [name], text


def test_reports_exact_word_differences_and_offsets(scanner):
    license_text = (
        TEMPLATES[0][1]
        .replace("any person", "any living person")
        .replace("merge, ", "")
    )
    ((name, start, end, reduction, similarity, missing, added),) = scanner.scan(
        f"😀 Hello. {license_text} Goodbye."
    )
    assert (name, start, end, missing, added) == (
        "MIT",
        9,
        8 + len(license_text),
        ["merge"],
        ["living"],
    )
    assert reduction > 0.7
    assert 0.95 < similarity < 1


@pytest.mark.parametrize(
    "text",
    [
        "She lost her driving license under the bridge.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU General Public License, version 7.",
        "Not all of the rights were reserved, said the copyright lawyer.",
        TEMPLATES[0][1].replace("is hereby granted", "is hereby not granted"),
    ],
)
def test_rejects_false_positives(scanner, text):
    assert scanner.scan(text) == []


def test_detects_adjacent_and_repeated_notices(scanner):
    assert names(scanner.scan(" ".join([*NOTICES.values()] * 20))) == [*NOTICES] * 20


def test_custom_templates_require_a_cue_word():
    custom_scanner = LicenseScanner([("Own", "by permission of the owl")])
    assert names(custom_scanner.scan("Used by permission of the owl.")) == ["Own"]
    with pytest.raises(ValueError, match="no cue"):
        LicenseScanner([("Own", "do as you like")])


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(None, f"{prose(1, 40_000)} {NOTICES['MIT']}")] * 2,
        (9, "_cc_ license"),
    ]
    scanned = records(
        scan_licenses(with_conflicting_columns(documents(spark, rows), "findings"))
    )
    assert_conflicting_columns_preserved(scanned)
    assert [len(row["findings"]) for row in scanned] == [0] * len(
        EDGE_CASE_DOCUMENTS
    ) + [1, 1, 0]


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
