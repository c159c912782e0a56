import os
from pathlib import Path

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_CONF, settings, write_tables
from viewledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "as_if_large"])
def at_any_size(spark, request):
    """Run a test with the default config and with one that forces large-table code paths."""
    with settings(spark, request.param):
        yield
