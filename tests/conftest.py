import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    from citeline.session import build_session

    s = build_session("citeline-tests", "local[8]", 8, driver_memory="8g")
    s.sparkContext.setLogLevel("ERROR")
    sc = s.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="citeline-ckpt-"))
    yield s


@pytest.fixture()
def tmp_out(tmp_path):
    """A path that does not exist yet, inside a fresh temporary folder."""
    return str(tmp_path / "out")
