import os
from pathlib import Path

import pytest

from tests import made_up
from tests.running import LARGE_SCALE_SETTINGS, SETTINGS_BY_DATASET
from trackside.session import build_session, configured

# The tests run thousands of tiny jobs, so runtime is dominated by compilation and forking a process per output file.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    " -Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "1m",
            "spark.file.transferTo": "false",
            "spark.sql.parquet.compression.codec": "none",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing sample data for all input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write synthetic input tables with hot keys, ties, duplicates, nulls and extreme values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=SETTINGS_BY_DATASET)
def data_dir(request, spark):
    """Parametrize over the sample data with default settings and the edge-case data with large-scale settings."""
    with configured(spark, SETTINGS_BY_DATASET[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def selected_cases(request) -> list[dict]:
    """Return the parameters of each test selected to run in the requesting module."""
    return [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
