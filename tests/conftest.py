import os
from pathlib import Path

import pytest

from ballpark import create_session
from tests.support import LARGE_INPUT_SETTINGS, settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the queries with their SQL on this folder of source tables instead",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return request.config.getoption("--tables") or str(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    )


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield
