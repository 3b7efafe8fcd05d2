"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from tallyglass.operators import running
from tallyglass.session import build_session
from tallyglass.sources.schemas import TABLE_SCHEMAS
from tests.awkward_data import generate_edge_case_tables
from tests.frames import write_data_folder

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST, since no result may depend on the zone."""
    settings = {
        # The tests run thousands of tiny jobs, which are fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(params=["whole", "sliced"])
def either_size(request, monkeypatch):
    """Run a test on both the small-table and the large-table code path."""
    if request.param == "sliced":
        monkeypatch.setattr(running, "SMALL_TABLE_ROWS", 0)
