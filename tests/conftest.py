import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from eddyline.session import build_session

    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"}
    s = build_session("local[*]", **conf)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        d = tempfile.mkdtemp(prefix="run-")
        s.sparkContext.setCheckpointDir(d)
    yield s


@pytest.fixture(scope="session")
def sf001():
    from tests.compare import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def con001(sf001):
    from tests.compare import duck

    return duck(sf001)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
