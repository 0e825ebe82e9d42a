import os

import pytest

from quipu.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                            "spark.driver.memory": "6g"})
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and the small odd copy."""
    return os.environ["TEST_DATA_DIR"]
