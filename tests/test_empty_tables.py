"""Tests that every built-in query handles empty input tables."""

import pytest

from tests import made_up
from tests.running import run_concurrently
from trackside.cli import get_builtin_queries

EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "board_metrics": [(0, 0, [])],
    "anomaly_metrics": [(0, 0, 0, "—")],
    "hub_travel_times": [("H06N", 0, 0), ("H06S", 0, 0)],
}


@pytest.fixture(scope="module")
def results(spark, selected_cases, tmp_path_factory):
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("empty"))
    return run_concurrently(
        spark, (case["query"] for case in selected_cases), data_dir, {}
    )


@pytest.mark.parametrize(
    "query", list(get_builtin_queries().values()), ids=lambda query: query.__name__
)
def test_query_accepts_empty_tables(results, query):
    assert sorted(
        tuple(row.values()) for row in results[query].result()
    ) == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(query.__name__, [])
