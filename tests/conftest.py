import os

import pytest

from lakeload.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="lakeload-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)
