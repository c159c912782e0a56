import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_documents(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
