import os

import pytest

from cadence.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="cadence-tests", spark_sql_shuffle_partitions="8")
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]
