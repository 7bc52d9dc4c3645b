import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from feedworks.session import build_session

    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        app_name="feedworks-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"})
    if session.sparkContext.getConf().get("spark.checkpoint.dir", None) is None \
            and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(checkpoints))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")
