import os

import pytest

from civitas.session import build_session, checkpoint_dir


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("civitas-tests", master="local[8]", shuffle_partitions=8,
                      extra={"spark.driver.memory": "8g"})
    checkpoint_dir(s)
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")
