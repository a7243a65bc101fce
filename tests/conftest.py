import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pinglake.session import build_session, settings
from tests.awkward import write_edge_case_tables


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session with a large UTC offset to expose results that depend on the time zone."""
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcasts so that joins are planned as if both sides were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small_tables", "awkward_tables"])
def data_dir(request) -> str:
    """Run a test on the sample tables, then on the edge-case tables with automatic broadcasts disabled."""
    if request.param == "awkward_tables":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)
