"""Tests for the corpus query CLI."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.made_up import stored
from trackside.llm.__main__ import QUERIES, main


def test_each_operator_has_a_command():
    assert len(QUERIES) == 10


@pytest.mark.usefixtures("spark")
def test_writes_all_rows_and_fails_if_output_exists(sample_dir, tmp_path):
    arguments = [
        "document_licenses",
        f"--data={sample_dir}",
        f"--out={tmp_path}/found.parquet",
    ]
    main(arguments)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments)
    output_ids, input_ids = (
        sorted(row["doc_id"] for row in rows)
        for rows in (stored(tmp_path, "found"), stored(sample_dir))
    )
    assert output_ids == input_ids
