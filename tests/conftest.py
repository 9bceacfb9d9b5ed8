import os
import tempfile

import pytest

from tillroll.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tillroll-tests", shuffle_partitions=4,
                            spark__driver__memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def as_of_2026(spark):
    spark.conf.set("tillroll.as_of", "2026-01-01 00:00:00")
    yield "2026-01-01 00:00:00"
    spark.conf.unset("tillroll.as_of")
