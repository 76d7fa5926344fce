import os
import tempfile

import pytest

from encore.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="encore-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    try:
        session.sparkContext.getCheckpointDir()
        has_dir = bool(session.sparkContext.getCheckpointDir())
    except Exception:
        has_dir = False
    if not has_dir and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="encore-ck-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def tmp_root(tmp_path):
    return str(tmp_path)
