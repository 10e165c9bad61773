import os
import tempfile

import pytest

from shelfshare.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shelfshare-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfshare-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shelfshare-test-")
