import os

import pytest

from terrastar.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("terrastar-tests", "local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
