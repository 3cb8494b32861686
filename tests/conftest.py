import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from newsdesk.session import build_session

    scratch = tempfile.mkdtemp(prefix="newsdesk-tests-")
    s = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="newsdesk-test-")


def tables(sf: str) -> str:
    return os.path.join(DATA, sf)
