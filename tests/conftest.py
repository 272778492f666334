import pytest

from feedline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("feedline-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
