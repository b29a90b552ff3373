import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from recordqa.session import build_session


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="recordqa-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recordqa-tests-"))
    yield session


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


def lines_frame(spark, texts):
    """Record lines from JSON texts, numbered from 1."""
    rows = [(i + 1, f"7/part-{i}.json", 1, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "line_id bigint, file string, line_no bigint, loaded_at timestamp, line string")
