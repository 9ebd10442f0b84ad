import os
import re
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from feedyard.session import build_session, checkpoint_root


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "feedyard-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    })
    checkpoint_root(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch(spark):
    from feedyard.session import work_dir

    return re.sub(r"^file:/+", "/", work_dir(spark, "test"))
