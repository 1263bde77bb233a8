import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from tumbletally.session import build_session

    root = tempfile.mkdtemp(prefix="tumbletally-test-")
    session = build_session("local[4]", app_name="tumbletally-tests", shuffle_partitions=4, extra={
        "spark.driver.memory": "4g",
        "spark.tumbletally.output.dir": os.path.join(root, "out"),
        "spark.sql.warehouse.dir": os.path.join(root, "warehouse"),
        "spark.executorEnv.PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    session.conf.set("spark.tumbletally.output.dir", os.path.join(root, "out"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tumbletally-case-")
