import os
import tempfile

import pytest

from depotlens.session import build_session

# Folder holding the sf0.001, sf0.01 and sf0.1 table sets.
TEST_DATA_DIR = os.environ["TEST_DATA_DIR"].rstrip("/")


def tables(name: str) -> str:
    return f"{TEST_DATA_DIR}/{name}"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="depotlens-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="depotlens-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="depotlens-test-")
